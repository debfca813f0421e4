"""Readers and writers for input tables, incoming CSV files, published output and intermediate results."""
