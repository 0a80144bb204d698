"""Column expressions for date arithmetic, ratios, text cleaning and XML parsing."""
