"""Table specs and access to the raw tables."""
