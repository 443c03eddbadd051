"""Readers for the landing tables and for raw files, and writers for results."""
