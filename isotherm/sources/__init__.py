"""Readers and writers for text files, Parquet tables and the cluster's shared working directory."""
