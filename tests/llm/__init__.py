"""Tests for the corpus operators, mostly against brute-force reference implementations."""
