"""Domain jobs.  Each public job takes ``(spark, base)`` where ``base`` is the
folder holding the input tables, and returns the report as a DataFrame."""
