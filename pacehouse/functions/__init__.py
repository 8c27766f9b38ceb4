"""Column expressions for date arithmetic, unit conversion, JSON parsing and geospatial calculations."""
