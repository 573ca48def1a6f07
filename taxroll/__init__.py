"""taxroll: Spark jobs that take a county property-tax roll and its recorded sales from raw
records to profiled, tested and modelled results.

Layout:

* ``taxroll.sources``   -- reading the raw tables with declared schemas, and the JDBC extract.
* ``taxroll.functions`` -- column expressions and the small scalar statistics helpers.
* ``taxroll.operators`` -- general DataFrame operators (cleaning, quantiles, profiles,
  distributions, tests, features, models, metrics, validation, current-record upkeep).
* ``taxroll.plans``     -- the property jobs: each takes ``(spark, tables_dir)`` and returns a
  DataFrame.
* ``taxroll.streaming`` -- jobs that keep results current as sale records arrive.
"""

__version__ = "0.1.0"
