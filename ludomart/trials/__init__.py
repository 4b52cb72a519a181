"""Dry runs that execute a full job in an isolated sandbox and return its output.

Use them to preview the effect of a load or rewrite before applying it to the warehouse.
"""
