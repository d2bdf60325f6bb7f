"""Sales cleaning, reporting and revenue forecasting on Apache Spark."""

from tillcast.settings import ForecastSettings

__all__ = ["ForecastSettings"]
__version__ = "0.1.0"
