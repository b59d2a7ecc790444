"""DataFrame-to-DataFrame transforms of the pipeline.

``clicks`` (dedup, duplicate groups, copy ranks), ``orders`` (the order
fold and its inspections), ``summary`` (per-user totals, top users),
``quality`` (declared checks), ``profile`` (frequencies, NULL profiles,
reconciliations, delivery lag) and ``sequence`` (skew-safe row numbers).
"""
