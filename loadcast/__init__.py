"""loadcast: hourly energy-consumption analytics and forecasting on Spark.

Every function is DataFrame in, DataFrame out.  Meter data is held long, one
row per (portfolio, meter_id, ts), so work that a single-machine script would
do in a loop over meters becomes one distributed plan keyed by meter.

Sub-packages:

* ``sources``    -- readers, resolvers and writers of the raw tables
* ``functions``  -- column expressions: hourly grids, calendar, parsing
* ``operators``  -- panel reshaping, cleaning, joins, aggregates, scoring
* ``models``     -- per-meter forecasters (profiles, least squares, trees,
  ARIMA, exponential smoothing, sequence windows)
* ``plans``      -- end-to-end jobs: backtests, submissions, segmentation
* ``streaming``  -- incremental readings merge and live portfolio totals
* ``jobs``       -- one function per named job, taking (spark, data_dir)
"""

__version__ = "0.1.0"

METER_KEY = ("portfolio", "meter_id")
