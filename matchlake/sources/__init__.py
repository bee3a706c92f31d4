"""Readers and writers for table sets (Parquet and CSV) and the shared storage folder."""
