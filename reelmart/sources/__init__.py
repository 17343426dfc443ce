"""Data sources and sinks: files, the catalog and relational databases."""
