"""Reports and batch jobs over the hospital-network tables."""
