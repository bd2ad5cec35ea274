"""DataFrame operators of the rating: each takes and returns DataFrames."""
