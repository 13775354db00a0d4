"""Readers and writers for Parquet tables, CSV folders and relational databases."""
