"""Reports and models built on the warehouse, the arrival archive and text data."""
