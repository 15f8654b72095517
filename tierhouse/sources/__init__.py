"""Readers, writers and row validation rules for the source systems."""
