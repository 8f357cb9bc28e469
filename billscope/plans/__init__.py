"""Reports: each is a function from input DataFrames to a result DataFrame,
with its constants as keyword parameters."""
