"""Readers: file formats in, DataFrames out."""
