"""Report operators: each takes DataFrames and parameters and returns one lazy DataFrame."""
