"""Column expressions used by the operators and plans."""

from tripcast.functions import bands, trip_functions, weather_functions

__all__ = ["bands", "trip_functions", "weather_functions"]
