"""Sources and sinks: landed tables, vendor files, Parquet stores, topics and the serving database."""
