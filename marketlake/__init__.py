"""marketlake: Spark jobs for an online-marketplace data lake.

The package loads the marketplace's operational tables (customers, geolocation,
sellers, products, category translations, orders, order lines and payments) into
lake tables, keeps them current with upserts and incremental appends, checks their
table rules, exposes a snapshot view over a commit-logged table, and computes the
sales and delivery analytics a dashboard shows.

Layout:

* ``marketlake.model``      -- table specifications (columns, types, keys, widths).
* ``marketlake.sources``    -- reading source snapshots, JDBC, log files; lake tables.
* ``marketlake.functions``  -- column expressions for the order and payment rules.
* ``marketlake.operators``  -- DataFrame operators: merge, checks, joins, numbering.
* ``marketlake.plans``      -- end-to-end jobs: loads, refreshes, ingest, analytics.
* ``marketlake.streaming``  -- restartable Structured Streaming refreshes.
"""

__version__ = "0.1.0"
