"""Studies: sets of reports computed from a single snapshot of the tables and saved."""
