"""Business jobs, one module per workflow."""
