"""Reusable Column expressions: rules, NULL-aware arithmetic, sentences."""
