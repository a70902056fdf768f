"""Readers and writers: files, landed tables, topics, HTTP and search indexes."""
