"""Statistical models of request and device behaviour."""
