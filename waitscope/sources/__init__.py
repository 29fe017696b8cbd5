"""Readers and writers for workbooks, CSV files, the fact table and the file manifest."""
