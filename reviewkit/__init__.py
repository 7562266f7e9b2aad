"""reviewkit: product-review analytics on Apache Spark.

The package turns a product-review table (or raw CSV deliveries of it) into
word statistics per year, per-user rankings of reviewed products, pairs of
users and products with overlapping tastes, and a few maintenance jobs that
keep the review table current.  Every job is a lazy DataFrame plan; Spark's
optimizer chooses the physical strategy and the sink triggers the work.

Layout:

* ``functions`` -- column expressions (tokenizing, calendar years, strict integer parsing).
* ``sources``   -- readers for the review table, the CSV delivery lines and the change feed.
* ``sinks``     -- table and text writers.
* ``operators`` -- reusable DataFrame operators (deduplication, per-group top-k,
  overlap joins, connected components, sketches, user-code hooks).
* ``plans``     -- the analyses, each a function of ``(spark, tables_dir)``.
* ``streaming`` -- incremental versions that survive restarts.
"""

__version__ = "0.1.0"
