"""Column expressions shared by the operators (parsing, trimming, formats)."""
