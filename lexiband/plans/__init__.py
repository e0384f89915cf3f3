"""Queries and jobs over a folder of Parquet tables, each a function of (session, folder)."""
