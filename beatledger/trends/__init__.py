"""Rates, trends and rankings by type, place and time."""
