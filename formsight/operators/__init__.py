"""Reusable relational operators, each a DataFrame-in, DataFrame-out function."""
