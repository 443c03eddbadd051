"""Column-level functions: text, hashtags, zoned timestamps, vectors and hashing."""
