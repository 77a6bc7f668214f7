"""DataFrame transformations for refreshing and merging blocklists."""
