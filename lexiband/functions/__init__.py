"""Column expressions: text normalization and tokenizing rules, band bounds, output lines."""
