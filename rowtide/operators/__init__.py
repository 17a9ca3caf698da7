"""DataFrame transformations for change data capture (CDC)."""
