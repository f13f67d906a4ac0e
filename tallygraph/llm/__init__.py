"""LLM training data preparation: filtering, deduplication, PII redaction, tokenization and archiving.

The operators take and return DataFrames, and ``queries`` applies them to stored tables. This subpackage depends on the
rest of the library, but not vice versa.
"""
