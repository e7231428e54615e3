"""Ready-to-run jobs over the study's tables: each takes ``(spark, folder)`` and returns a DataFrame."""
