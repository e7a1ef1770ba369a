"""Sampling, sketches and weighting for low-cost approximate results with known error."""
