"""Readers for input tables and text files, and writers for tables and reports."""
