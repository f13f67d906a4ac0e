"""Test suite for tallygraph."""
