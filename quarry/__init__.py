"""quarry: warehouse and data-lake jobs expressed as Spark DataFrame plans.

Sub-packages:

* ``sources`` -- declared input schemas, readers and table writers;
* ``functions`` -- column expressions (time, text, log parsing);
* ``operators`` -- reusable plan pieces (keyed loads, dense keys, skew-safe
  running counts, quality checks, change stamping);
* ``plans`` -- the jobs, one function ``(spark, data_folder, **params)`` each;
* ``streaming`` -- Structured Streaming loads of arriving event files.
"""

__version__ = "0.1.0"
