"""Readers for CSV files, plain-text documents and folders of named tables."""
