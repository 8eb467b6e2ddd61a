"""Writers for full loads, incrementally updated tables and intermediate results."""
