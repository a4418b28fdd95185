"""Preparation of training text for language models.

Operators for personal data, repeated lines, near duplicates, URL lists, source
mixing, web archives, chat formatting, tokenization and quality rules. Each takes
and returns DataFrames; ``queries`` applies them to whole tables.
"""
