"""Handwritten digits dataset: nearest-neighbour search and classification."""
