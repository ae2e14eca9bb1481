"""Sketch-based approximations of metrics that are expensive to compute exactly."""
