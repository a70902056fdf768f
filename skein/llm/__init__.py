"""Operators that prepare text corpora for training language models.

Each module holds one operator as a function of DataFrames, and a thin job
over a folder of Parquet tables: a function of ``(spark, data_dir)``.
"""
