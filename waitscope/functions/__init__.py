"""Column expressions: text, numbers, exact rounding, the fiscal calendar and wait measures."""
