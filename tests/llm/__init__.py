"""Tests for the corpus operators. All generated text, including any PII, is synthetic."""
