"""Structured Streaming jobs that ingest requests, uploads or orders from directories of Parquet files.

Results do not depend on batch boundaries, arrival order or restarts. The jobs use no watermarks,
because late data must always be processed and duplicates must be dropped however late they arrive.
"""
