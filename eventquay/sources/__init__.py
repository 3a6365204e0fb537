"""Sources and sinks: landing folders, Parquet datasets, keyed tables and databases."""
