"""Batch and streaming sources for typed tables and pipe-delimited text."""
