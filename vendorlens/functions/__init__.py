"""Column expressions: text codes, dates, exact rounding and the scoring formulas."""
