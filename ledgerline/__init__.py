"""ledgerline: banking-ledger and retail analytics as composable Spark DataFrame jobs.

The package is organised by role:

* ``sources``   -- table schemas, catalog registration, Parquet/CSV/JDBC readers and sinks
* ``functions`` -- column-level helpers (signed sums, number coercion, month keys, ...)
* ``operators`` -- reusable DataFrame -> DataFrame building blocks (global numbering,
                   drill-down filters, quality rules, key profiling, sketches)
* ``plans``     -- end-to-end jobs over the warehouse tables, each runnable as
                   ``job(spark, tables_dir)``
* ``streaming`` -- Structured Streaming versions of the ledger and retail jobs
"""

__version__ = "0.1.0"
