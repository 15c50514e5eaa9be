"""wardstats: hospital admissions, charges and billing analytics on Spark.

The package is organised by role:

* ``wardstats.sources``   - table contracts, readers and snapshot sinks
* ``wardstats.functions`` - column expressions (formatting, parsing, money)
* ``wardstats.operators`` - DataFrame-to-DataFrame building blocks, business
  rules, integrity checks and the hospital reports
* ``wardstats.plans``     - runnable jobs that take ``(spark, location)``, read
  the stored tables and compose operators
* ``wardstats.streaming`` - the same rules applied to arriving feed rows
"""

__version__ = "0.1.0"
