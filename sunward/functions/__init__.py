"""Column expressions for measures, timestamps, coordinates, text and JSON."""
