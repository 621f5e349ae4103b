"""Slow, pure-Python reference implementations of the jobs, used to compute expected results in tests."""
