"""Readers for raw landing inputs and Parquet table sinks."""
