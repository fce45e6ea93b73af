"""Storage layer: scratch tables, versioned outputs and incrementally merged tables."""
