"""Readers for landed feeds, stored tables and lookup tables."""
