"""skydesk: airport ticketing on Spark.

Staff issue tickets to passengers against earlier reservations. This package
loads the ticketing tables, settles batches or streams of issue requests into
new tickets, checks the integrity of the tables and builds the standing
reports, all as Spark DataFrame jobs.

Subpackages:

- ``sources``: declared table schemas, typed loading and the parquet sinks.
- ``functions``: column expressions shared by the operators (UTC calendar
  arithmetic, name normalisation, size-checked broadcast).
- ``operators``: DataFrame-to-DataFrame building blocks (issuing, integrity,
  reports, timing checks, sketches).
- ``plans``: jobs that run over a folder of tables, one per named query.
- ``streaming``: Structured Streaming versions of issuing and feed monitors.
"""

__version__ = "0.1.0"
