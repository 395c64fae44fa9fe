"""Remove near-duplicate documents and repeated passages."""
