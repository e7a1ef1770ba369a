"""Reusable `DataFrame -> DataFrame` transformations for use with `DataFrame.transform`."""
