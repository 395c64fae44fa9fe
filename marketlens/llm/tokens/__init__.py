"""Token counting, encoding and decoding with existing vocabularies."""
