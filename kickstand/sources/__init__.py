"""Readers for raw tables, CSV trip files and stored station feed responses."""
