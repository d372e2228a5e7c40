"""Readers for landed files and raw tables, per-source conformers, and Parquet sinks."""
