"""Readers and writers for input tables, text files, saved matrices and saved models."""
