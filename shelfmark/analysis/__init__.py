"""Analyses of the catalog, the requests and their matches."""
