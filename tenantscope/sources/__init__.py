"""Readers and writers: typed table loading, raw lease CSV parsing, dataset publishing."""
