"""Plans built from operators: feature recipes, training, scoring, diagnostics."""
