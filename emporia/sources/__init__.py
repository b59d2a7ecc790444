"""Where data comes from and goes: topic logs (``topics``) and the layered
Parquet tables of a lakehouse (``tables``)."""
