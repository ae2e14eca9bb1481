"""Diagnostic jobs that show the output of individual sourcing pipeline steps, for validating new data."""
