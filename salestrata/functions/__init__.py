"""Column expressions for type casting, money, time and value tiers."""
