"""Column-level functions: numeric parsing, text normalization, dates, formulas."""
