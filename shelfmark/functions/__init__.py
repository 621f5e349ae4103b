"""Column expressions for text normalization, match keys, similarity metrics and catalog field parsing."""
