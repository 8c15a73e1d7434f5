"""Readers: Parquet folders, CSV in several dialects, monthly file selection."""
