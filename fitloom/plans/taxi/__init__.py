"""Taxi trips and fares: data profiling, ride features, location clustering and tip models."""
