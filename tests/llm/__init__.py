"""Tests for the corpus operators, using brute-force reference implementations, round trips and held-out labels."""
