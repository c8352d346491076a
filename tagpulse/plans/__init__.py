"""Jobs: each reads a folder of tables (``<name>.parquet``) and returns a DataFrame."""
