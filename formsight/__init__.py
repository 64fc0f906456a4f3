"""formsight: analytics over a creature-stats catalog and its account tables, on Spark.

The library is a set of DataFrame-in, DataFrame-out functions:

* ``functions`` -- column rules shared by every job (strict integer parsing of
  delivered totals, request validation status).
* ``sources`` -- reading the delivered tables, CSV deliveries and exports, JDBC.
* ``operators`` -- reusable relational building blocks: rankings, grouped
  counts, joins that split hot keys, account-table maintenance, sketches and
  rename-chain resolution.
* ``plans`` -- the named jobs (rankings, counts, ingest, account maintenance,
  login checks), each a function of ``(spark, tables_dir)``.
* ``streaming`` -- Structured Streaming versions of ingest, login checks and
  request merging, restartable from their checkpoints.
"""

__version__ = "0.1.0"
