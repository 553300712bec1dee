"""Analytical reports built from incident DataFrames."""
