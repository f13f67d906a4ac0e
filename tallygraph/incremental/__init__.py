"""Stored tables that are updated incrementally as new batches arrive.

Each table's module provides ``initialize``, which populates an empty store, and ``apply``, which merges a batch. Both
commit atomically and ``apply`` is idempotent, so an interrupted job can be recovered by rerunning it.
"""
