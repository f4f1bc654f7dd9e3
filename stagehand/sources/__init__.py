"""Readers for the stage, its upload log and the Parquet tables."""
