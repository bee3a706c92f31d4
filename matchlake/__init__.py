"""matchlake: ball-by-ball cricket records turned into trusted tables and answers on Spark.

The package is organised by layer:

* ``sources``   - readers and writers for raw Parquet/CSV extracts and stored layers.
* ``functions`` - column expressions (trimming, sentinel tests, safe parsing, date keys).
* ``operators`` - general ``DataFrame -> DataFrame`` operators: cleaning, profiling,
  validation, dimensional modelling, metrics and estimators.
* ``plans``     - the cricket schema bound to those operators: row contracts, cleaning
  recipes, the star schema, the named reports and the batch jobs.
* ``streaming`` - Structured Streaming jobs over arriving delivery files.

Every operator returns a lazy DataFrame so Catalyst can prune columns, push filters into
the Parquet scan and pick join strategies; nothing collects table data to the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
