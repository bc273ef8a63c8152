"""Operators: storage-agnostic DataFrame transformations."""
