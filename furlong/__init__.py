"""furlong: tabular feature engineering, model training and batch scoring on Spark.

Subpackages:

* ``sources``   -- reading tables and uploads, versioned storage, CSV export
* ``functions`` -- column expressions: numbers, text, dates, formulas
* ``operators`` -- DataFrame operators: filters, windows, encoders, relevance, metrics
* ``plans``     -- feature recipes, training, scoring and diagnostics built from operators
* ``streaming`` -- Structured Streaming jobs for the results feed and scoring requests
* ``jobs``      -- ready-made jobs over the race-panel tables
"""

__version__ = "0.1.0"
