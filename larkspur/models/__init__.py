"""MLlib-backed model fits and their reports as DataFrames."""
