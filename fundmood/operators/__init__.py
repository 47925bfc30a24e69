"""Transformations: each operator takes and returns DataFrames."""
