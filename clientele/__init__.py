"""Customer analytics and tabular modelling on Spark DataFrames.

Sub-packages:

* ``sources``   - table loading, CSV import/export and validating ingest jobs
* ``functions`` - column expressions (bins, rules, scores, text) and small
                  numeric helpers used inside Arrow-batched UDFs
* ``operators`` - DataFrame-to-DataFrame building blocks (ranking, quantiles,
                  profiling, cleaning, encoding, scaling, splits, metrics)
* ``plans``     - end-to-end jobs over the retail estate's tables
* ``streaming`` - Structured Streaming jobs that keep keyed tables current
"""

__version__ = "0.1.0"
