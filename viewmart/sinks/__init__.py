"""Output sinks: Parquet tables, folder and SQL database warehouses, and streaming sinks."""
