"""Cars dataset: fuel economy analysis."""
