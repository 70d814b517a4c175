"""Data sources and sinks: Parquet directories, databases, CSV files and the text service."""
