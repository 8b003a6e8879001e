"""Column expressions for the marketplace's order, payment and text rules."""
