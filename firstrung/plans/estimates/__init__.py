"""Sketch-based approximate aggregations: a single scan, fixed memory and known error bounds."""
