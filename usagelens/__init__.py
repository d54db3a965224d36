"""usagelens: load structured application logs into a usage table and audit them with Spark.

The package reads directories of JSON log files written by a clinical cohort-query web
application, frames and validates their records, lifts common request fields out of each
free-form payload and appends the rows to one usage table.  On that table it offers the
eleven audit views (who counted, fetched, searched, logged in, saved, deleted or exported,
with the outcome and duration of each query) and a set of reports built on them.

Everything is expressed with the DataFrame API so that Catalyst prunes, pushes filters into
the Parquet scan and picks join strategies; only the framing of raw file bytes into JSON
records runs in Python (Arrow batches, each file in slices).
"""

import sys

from pyspark import cloudpickle

from usagelens.schema import USAGE_LOG_COLUMNS, USAGE_LOG_SCHEMA

# Python tasks (record framing, Unicode folding, heavy-hitter summaries) receive this
# package's functions by value, so executors need only PySpark and its Arrow/pandas deps.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["USAGE_LOG_COLUMNS", "USAGE_LOG_SCHEMA"]
