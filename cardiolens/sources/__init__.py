"""Readers and writers: Parquet tables, raw intake CSV lines, CSV and text reports."""
