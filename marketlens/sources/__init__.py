"""Read source tables, and write scratch data and persisted tables."""
