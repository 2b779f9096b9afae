"""faremill: trip-record cleaning, summaries and dashboard queries on Spark.

The library turns raw monthly taxi trip records into a clean trip table,
five summary tables ("marts") and the results behind an operations
dashboard.  Every step is a function from DataFrames to a DataFrame, so a
job is a chain of lazy transformations that Spark plans as a whole.

Packages:

- ``faremill.sources``: reading raw trips and zones with declared schemas,
  writing the clean table and the marts.
- ``faremill.functions``: column expressions (derived trip fields,
  rounding, weekday order).
- ``faremill.operators``: cleaning steps, relational helpers (top-k,
  zone naming) and table profiles.
- ``faremill.plans``: marts, exploratory analyses, dashboard sheets, and
  the batch jobs that write them.
- ``faremill.streaming``: incremental versions of cleaning and the marts
  over arriving trip files.
"""

__version__ = "0.1.0"
