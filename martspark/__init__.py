"""martspark: batch and streaming reports over delimited files, star schemas and text, on Spark.

The library is organised in layers:

* ``sources``   -- typed readers and writers (Parquet tables, delimited text, report folders);
* ``functions`` -- column expressions (tokenising, trimming, tariff classification, date maths);
* ``operators`` -- composable DataFrame -> DataFrame building blocks (joins, aggregates, top-k,
  global positions, sketches);
* ``plans``     -- ready-made reports built from them, one function per report;
* ``streaming`` -- the same reports maintained incrementally with Structured Streaming.

Every report is a lazy DataFrame; nothing is collected to the driver.
"""

__version__ = "0.1.0"
