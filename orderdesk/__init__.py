"""orderdesk: order-and-delivery reporting on Spark.

Loads and checks orders, items, deliveries, customers and companies;
totals, searches, pages and formats the order report; audits, summaries,
approximate statistics, exports, streams and models over the same data.
Every job is in :mod:`orderdesk.jobs` as ``(spark, folder) -> DataFrame``.
"""

__version__ = "0.2.0"
