"""portolan: a PySpark warehouse for visitor-arrival records.

The package turns raw landing inputs (monthly arrival record files, a file
listing, city demographics and city temperatures as CSV text, and SAS
``proc format`` code-list text) into a Parquet star schema, checks it, and
answers analytical questions over it.  Every transform is a DataFrame
operation planned by Catalyst; nothing passes table data through the driver.

Layout:

* ``functions`` - column expressions (lenient casts, SAS day numbers, text).
* ``sources``   - readers for the raw inputs and Parquet table sinks.
* ``operators`` - reusable DataFrame -> DataFrame transforms.
* ``plans``     - jobs that wire operators into warehouse builds and reports;
  each job takes ``(spark, folder)``.
* ``streaming`` - Structured Streaming jobs over landing arrival records.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
