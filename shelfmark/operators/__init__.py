"""The matching pipeline: similarity joins, record linkage between requests and a catalog, and reports."""
