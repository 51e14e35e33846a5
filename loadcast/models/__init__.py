"""Forecasters.  Each takes the whole panel and returns forecasts for every
meter in one job: ``(portfolio, meter_id, ts, yhat)``."""
