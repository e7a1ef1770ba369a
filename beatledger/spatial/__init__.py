"""Spatial analysis of incidents: grids, nearest neighbours, hotspots and patrol posts."""
