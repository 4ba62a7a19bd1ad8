"""Approximate queries using bounded-size sketches, where exact results would require shuffling the archive."""
