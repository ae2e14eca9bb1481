"""Supplier pricing jobs: margins, price comparisons and changes over time."""
