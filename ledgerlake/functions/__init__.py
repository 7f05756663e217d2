"""Column-level building blocks: time handling, exact sums and the JSON codec."""
