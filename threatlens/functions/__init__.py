"""Column expressions for the cleaning and banding rules."""
