"""Writers: the raw page archive, bronze batch files and layer tables."""
