"""Readers for source files and the input tables in a dataset directory."""
