"""Reports: read-only DataFrame transformations."""
