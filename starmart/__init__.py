"""starmart: a dimensional warehouse for payment-card transactions on Spark.

Flat card records are split into a star schema (a transaction fact with
customer, card, merchant, transaction-type and calendar dimensions) and
summarised into spend reports, trends, cubes and customer value deciles.
Every step is a DataFrame plan: keys and totals do not depend on how the
data is partitioned, and nothing unbounded passes through the driver.

Layout:
    starmart.schema      column lists and types of the flat and star tables
    starmart.functions   column expressions (exact money, calendar, feed fields)
    starmart.operators   general operators (numbering, dimensions, summaries, ...)
    starmart.sources     readers and writers (tables, delimited text, feed, store)
    starmart.plans       the card warehouse's named reports and jobs
    starmart.streaming   Structured Streaming ingest and running aggregates
"""

__version__ = "0.1.0"
