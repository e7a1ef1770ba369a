"""Helpers that tune execution plans without changing results."""
