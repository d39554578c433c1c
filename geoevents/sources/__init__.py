"""Readers for landed tables, raw files, boundary files and portal replies."""
