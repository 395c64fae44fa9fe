"""Document quality filtering with heuristic rules and a trained classifier."""
