"""Declared table schemas and reads and writes of Parquet tables, delimited text and topics."""
