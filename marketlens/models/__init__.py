"""Models that explain prices and durations and predict listing and buyer behaviour."""
