"""Whole jobs over a folder of Parquet tables, each a function of (spark, data_dir)."""
