"""Readers: stored tables with declared schemas and landed payload files."""
