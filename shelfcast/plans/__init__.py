"""End-to-end plans: backtests, model comparisons and run records."""
