"""Reports over the stored tables, run individually, by request path, or in batch from a request log."""
