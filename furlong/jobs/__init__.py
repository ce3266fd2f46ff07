"""Ready-made jobs over the race-panel tables.

Each job is a function ``(spark, root) -> DataFrame`` where ``root`` is the
folder holding the tables as ``<name>.parquet``.  Jobs that store results
(dataset versions, feature sets, models) write under the session's shared
workspace (see :mod:`furlong.session`).  Where a job's result can be stated in
SQL, the module carries that SQL as a constant; tests compare the job with it.
"""
