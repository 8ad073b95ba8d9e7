"""Market time-series analytics on PySpark: candles, features, forecasts, quotes and trades."""

from wickwork.session import build_session

__all__ = ["build_session"]
