"""Whole jobs over a folder of source tables; each returns a DataFrame."""
