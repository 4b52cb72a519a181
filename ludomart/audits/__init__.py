"""Audit the warehouse against its constraints, source and load history without modifying loaded tables."""
