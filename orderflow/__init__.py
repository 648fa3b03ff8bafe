"""orderflow: sales and demand-planning analytics on Spark DataFrames.

Sub-packages:

* ``sources``   -- file, catalog, JDBC and connector readers and writers
* ``functions`` -- column expressions (text, dates, pricing, user functions)
* ``operators`` -- table operators (keyed mutations, relational helpers,
  aggregates, windows, data quality)
* ``plans``     -- whole jobs over the planning tables: reports, the
  order-linking pipeline, storage round trips and sales-message jobs
* ``streaming`` -- Structured Streaming jobs over the sales message log
"""

__all__ = ["session"]
