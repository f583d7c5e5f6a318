"""Readers, cleaning and writers for the raw fund tables."""
