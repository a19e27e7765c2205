"""Reading the four source tables and writing results."""
