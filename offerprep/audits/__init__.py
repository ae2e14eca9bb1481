"""Audit jobs that explain a sourcing run's results and find gaps in its rules."""
