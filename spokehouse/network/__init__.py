"""Station graph algorithms built on joins and aggregations, without collecting the graph."""
