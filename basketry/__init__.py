"""basketry: online-shop analytics as Spark DataFrame jobs.

The package reads the raw shop datasets (users, categories, products,
transactions, browsing sessions and session-store cell puts), normalises
them and computes sales reports, basket analysis, clickstream measures,
a key-sorted session store, data-quality checks, stock allocation and
streaming variants of the main aggregates.

Layout:

* ``functions``  column expressions shared by all operators (time parsing,
  exact money arithmetic, JSON cells);
* ``sources``    declared schemas, table readers and file sinks;
* ``operators``  DataFrame-in, DataFrame-out transformations;
* ``plans``      named queries over a folder of tables and batch jobs;
* ``streaming``  Structured Streaming versions of the order and session jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
