"""shoplens: e-commerce clickstream and order-stream analytics on Apache Spark.

The library is a set of DataFrame -> DataFrame functions with I/O at the edges:

* ``shoplens.functions`` -- column expressions: tolerant parsing of raw text
  (prices, dates, order fields), exact money sums, price bands, rounding.
* ``shoplens.sources`` -- readers and writers: the clickstream export, the
  analysis tables (marts), the order file and the order topic.
* ``shoplens.operators`` -- the analysis itself: cleaning and marts, the
  clickstream reports, data-quality checks and the order aggregates.
* ``shoplens.streaming`` -- the Structured Streaming order consumer and the
  batch evaluation of its minute-trigger schedule.
* ``shoplens.plans`` -- ready-to-run jobs over a folder of tables.

Every function works on whatever DataFrame it is given and leaves physical
planning to Catalyst; none collects data to the driver.
"""

__version__ = "0.1.0"
