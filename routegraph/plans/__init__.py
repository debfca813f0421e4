"""Batch jobs that chain operators from input to published output."""
