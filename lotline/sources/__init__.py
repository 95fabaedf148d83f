"""Readers for the offices' source tables and delivered files."""
