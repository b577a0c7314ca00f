"""Column-level building blocks: record contracts, JSON members, time, bands."""
