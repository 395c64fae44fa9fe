"""Exact search over a full table: vector search, lexical search and hard negative mining."""
