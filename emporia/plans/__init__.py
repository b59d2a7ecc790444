"""Jobs: layer builds, upserts and refresh (``layers``), SQL models
(``models``), named jobs over a folder of input tables (``queries``) and
the DuckDB statements the tests compare them with (``duckdb_sql``)."""
