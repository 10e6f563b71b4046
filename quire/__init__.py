"""quire: relational reporting and table-maintenance jobs on Spark.

Every job is a function from DataFrames (or table paths) to a DataFrame,
built from Spark's own operators so Catalyst can prune, push down and
re-plan it.  The packages are:

- ``sources``    declared table schemas, typed loads, clustered and snapshot writes
- ``functions``  column expressions (text, dates, numbers, phones)
- ``operators``  reusable relational building blocks (ordered scans, checks,
                 table changes, hierarchies, series, entitlements)
- ``plans``      the reporting and maintenance jobs over the bookshop,
                 film-rental and ride-hailing tables
- ``streaming``  the same jobs kept current from a change stream
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
