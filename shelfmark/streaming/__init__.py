"""Structured Streaming jobs for incoming requests, catalog updates and dump files."""
