"""monthstar: a monthly subscription warehouse built as Spark jobs.

Customer-extract CSV deliveries are typed and validated into a landing table,
grown into plan and device lookups, staged with defaults, kept as type-2
history with stable surrogate keys, conformed to calendar and lookup keys and
published into a star schema that the reports read.

Every layer has two forms:

* a bulk plan (``monthstar.plans.warehouse.Warehouse``) that derives the layer
  for all months at once from the raw tables with joins, windows and
  aggregations, used for backfills and for the reports, and
* an incremental run (``monthstar.plans.monthly_load``) that applies one run
  date at a time and writes each step as a new table version.

Both follow the same rules and are tested to agree.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
