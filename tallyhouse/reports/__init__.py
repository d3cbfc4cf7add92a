"""Reports over the fact table, the order summary and the items sold."""
