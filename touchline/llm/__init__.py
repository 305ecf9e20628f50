"""Operators that prepare text corpora for training language models.

Operators never truncate texts. Each task processes batches of about one megabyte, or a single
longer text, so its memory usage depends on the longest text rather than on the corpus size.
"""
