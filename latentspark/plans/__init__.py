"""Jobs that read the landing tables and return DataFrames, one per result."""
