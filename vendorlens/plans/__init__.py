"""Report plans: each function takes the source tables and a config and returns a DataFrame."""
