"""Preparing web text for language-model training: cleaning, deduplication, tokenizing and packing.

Nothing outside this package imports it.
"""
