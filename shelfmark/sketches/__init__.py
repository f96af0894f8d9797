"""Sketch-based approximations for queries that would otherwise shuffle every key."""
