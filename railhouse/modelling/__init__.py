"""Transform raw files into validated star-schema tables."""
