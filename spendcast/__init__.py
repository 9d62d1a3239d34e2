"""Cloud-spend forecasting on Spark.

Rolls billed cost lines up a business-unit hierarchy into monthly series,
cleans every series, forecasts each one with a damped-trend model or a
straight line, and publishes actuals and forecasts per cloud provider.
All work is expressed as DataFrame plans; nothing is collected per series.
"""

from spendcast.config import DEFAULT_PROVIDERS, ForecastConfig

__all__ = ["DEFAULT_PROVIDERS", "ForecastConfig"]
