"""Structured Streaming jobs: idempotent bronze ingest (``ingest``),
stateful silver and gold maintenance (``state``) and the raw tap (``tap``)."""
