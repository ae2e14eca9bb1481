"""The sourcing pipeline from price list to report, and the jobs that deliver its results."""
