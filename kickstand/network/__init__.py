"""Graph and geospatial analyses: zones, paths, dockless demand and rebalancing plans."""
