"""zonecast: weather-driven gas demand forecasting over many network zones, on Spark.

The package turns raw grid readings, weather observations and forecasts, outage
notices and landed API payloads into daily feature tables, trains and backtests
per-zone demand models, scores multi-day forecasts and keeps the report tables
that dashboards read.  Every job is a DataFrame plan keyed by ``zone``; nothing
is gathered on the Spark driver.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
