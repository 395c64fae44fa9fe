"""Small extracts for manually validating report metrics, one analysis step at a time.

Each function is an entry point that reads its tables from `data_dir`.
"""
