"""Incremental readings: merge deliveries as they arrive and keep portfolio
totals current."""
