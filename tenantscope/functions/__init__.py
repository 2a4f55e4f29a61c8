"""Column expressions shared by every analysis: business terms, rates and rounding."""
