"""Warehouse models, from staged trips to marts, implemented as DataFrame transformations."""
