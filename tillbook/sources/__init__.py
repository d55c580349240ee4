"""Readers and writers: Parquet tables, text files, the versioned store, catalogs and JDBC."""
