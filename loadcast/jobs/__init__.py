"""Named jobs.  Each takes ``(spark, data_dir)`` plus keyword parameters,
reads the raw tables under ``data_dir`` and returns its result DataFrame.

Jobs that persist outputs write them under a fresh folder of the session's
output root (see ``loadcast.session``).  Where a job's result can be stated
in SQL, a constant ``*_SQL`` beside it gives that statement over the raw
tables, used by the test-suite as an independent check.
"""
