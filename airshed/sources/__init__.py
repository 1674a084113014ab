"""Readers for the raw inputs: Parquet tables, landed JSON documents and archive CSV files."""
