"""Preparing text corpora for language-model training: filters, scores, de-duplication, mixing.

Operators take DataFrames and column names; ``jobs`` applies them to stored tables.
"""
