"""Readers of landed topics and vendor responses."""
