"""Spark-native analytics: relational jobs, statistics, features, models, graphs,
portfolio risk and windowed streams, all written as DataFrame transformations.

Subpackages:

* ``sources``   -- readers and writers (tables, text, CSV, LIBSVM, JDBC, cell tables)
* ``functions`` -- column-expression helpers (string fields, strict times, arrays)
* ``operators`` -- reusable DataFrame operators (ordering, sampling, statistics,
  metrics, graphs, risk, features, clustering, supervised learning, recommendation)
* ``plans``     -- whole jobs over named input tables, one function per report
* ``streaming`` -- Structured Streaming jobs (windows, exactly-once ingest, retraining)
"""

__version__ = "0.1.0"
