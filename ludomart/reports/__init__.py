"""Reports on sales, ratings and play activity. Monetary amounts are never converted or summed across currencies."""
