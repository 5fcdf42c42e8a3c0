"""Reports built on the data models: demand, riders, imbalance, dock capacity and geography."""
