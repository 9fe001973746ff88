"""Typed table loading and parquet sinks."""
