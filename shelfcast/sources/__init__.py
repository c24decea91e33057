"""Readers for the three delivered tables: sales, products and forecasts."""
