"""Readers and writers for the feed, lookup files, Parquet tables, the SQL catalog and relational databases."""
