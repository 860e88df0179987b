"""Prepare text corpora for training language models: label, filter, deduplicate, format and tokenize.

The rest of the library doesn't depend on this package.
"""
