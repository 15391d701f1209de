"""Jobs for preparing language-model training data: filtering, extraction, deduplication,
search, scoring, mixing and tokenisation of large text collections.

Each module holds one operator (DataFrame in, DataFrame out); ``jobs`` applies them to the
tables of a folder. Nothing outside this subpackage imports it.
"""
