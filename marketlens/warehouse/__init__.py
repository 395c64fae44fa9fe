"""Load, merge and export jobs that maintain the warehouse tables."""
