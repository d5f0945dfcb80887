"""Find vacation spots in flight, weather, census and attraction data with PySpark."""

__version__ = "0.1.0"
