"""Approximate statistics with error bounds, computed from sketches and random samples."""
