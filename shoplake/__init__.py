"""shoplake: retail lakehouse jobs as plain Spark DataFrame functions.

Subpackages:

* ``sources``   - typed scans of CSV exports, lake tables, file inventories, topics
* ``operators`` - row mutations, upserts and versioned tables
* ``functions`` - column expressions: order-event codec, generators, text folding
* ``plans``     - batch jobs (ingest, sales, customers, quality, events, tables, models)
* ``streaming`` - checkpointed Structured Streaming jobs
"""

__version__ = "0.1.0"
