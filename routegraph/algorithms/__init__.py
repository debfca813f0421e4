"""Iterative graph algorithms, written as repeated joins and aggregations."""
