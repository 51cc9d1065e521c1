"""Operators for preparing language-model training data: tokenizing, filtering,
de-duplicating, searching, formatting and packing documents."""
