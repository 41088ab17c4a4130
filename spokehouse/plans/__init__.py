"""Jobs that modify a warehouse: loading, refreshing, validating and publishing reports."""
