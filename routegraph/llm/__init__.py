"""Prepare text corpora for language-model training: profiling, filtering, deduplication, formatting and packing.

Nothing else in the library depends on this package.
"""
