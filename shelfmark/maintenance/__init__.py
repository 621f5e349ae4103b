"""Validation and incremental updates for persisted catalogs and matches."""
