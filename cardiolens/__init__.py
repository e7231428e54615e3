"""Distributed cleaning, profiling, balancing, modelling and evaluation of survey tables on Spark.

Every step takes and returns Spark DataFrames; only small summaries (quartiles, class counts,
fitted coefficients) ever reach the driver.
"""

__version__ = "0.1.0"
