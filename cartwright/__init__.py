"""cartwright: cleaning, quality checks and replication for an online shop's order data, on Spark.

The library is organised the way the data flows:

* ``sources``   - typed readers for the raw tables, CSV exports, and versioned table publishing.
* ``functions`` - Column-level rules (email, phone, country, currency, labels, usernames, JSON).
* ``operators`` - DataFrame-level building blocks (top-1 per key, key checks, change merging,
  profiling, connected components).
* ``plans``     - the jobs a data team runs: the four cleaning models, reports over them,
  load audits, replication of the change feed, and the feedback classifier.
* ``streaming`` - the same jobs kept current incrementally with Structured Streaming.
"""

__version__ = "0.1.0"
