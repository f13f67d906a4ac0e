"""Structured Streaming jobs that maintain tables incrementally.

Late data is always accepted, so there are no watermarks, and a table depends only on which rows have arrived, not on
their order or batching. Each job stores its offsets, state and tables under one folder, and resumes from that folder
on restart without losing or duplicating rows.
"""
