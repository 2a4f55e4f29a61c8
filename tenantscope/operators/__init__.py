"""Analyses as functions from a ``Portfolio`` (or DataFrames) to a lazy DataFrame."""
