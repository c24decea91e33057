"""Relational operators over sales, products, markets and series."""
