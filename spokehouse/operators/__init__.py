"""DataFrame-to-DataFrame transformations that do not read from or write to the warehouse."""
