"""Structured Streaming jobs that incrementally update metrics from purchases and listing changes.

Records can arrive weeks late and must still be included, so no job sets a watermark. Each job takes
a streaming DataFrame and a folder, processes all data that has arrived since its last run in that
folder, and returns the published table.
"""
