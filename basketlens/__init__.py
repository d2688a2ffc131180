"""basketlens: household retail loyalty analytics on Spark.

The package turns raw household purchase, product, demographic, campaign,
coupon and in-store promotion records into a dimensional model and answers
questions about it: which households spend more or less over time, which
categories move with them, how demographics relate to spend, and how spend
changes around campaigns and promotions.

Layout:

* ``sources``   input schemas, readers and table writers
* ``functions`` reusable column expressions (calendar, trend rule, ratios)
* ``operators`` DataFrame-to-DataFrame builders for model tables and aggregates
* ``plans``     named jobs over a dataset folder: builds, reports, analyses, checks
* ``streaming`` Structured Streaming ingest and incremental household trends
"""

__all__ = ["config"]
