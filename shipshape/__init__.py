"""shipshape: profiling, cleaning, summarising and binary-outcome modelling of tables on Spark.

Every operator is a function from DataFrame to DataFrame (or to a small fitted object), so
steps compose with ``DataFrame.transform``. Statistics that must reach the Spark driver are
only those whose size depends on the number of columns, levels or buckets, never on rows.
"""

__version__ = "0.1.0"
