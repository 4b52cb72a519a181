"""Data sources and storage: exports, databases and the warehouse."""
