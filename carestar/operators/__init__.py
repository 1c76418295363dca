"""DataFrame-to-DataFrame operators: keys, versioned merges, joins, marts, checks."""
