"""Column expressions: geohash, coordinate parsing, distance and text keys."""
