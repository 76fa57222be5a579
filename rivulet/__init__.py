"""rivulet: batch and streaming ETL jobs for an online shop and a survey, on Spark.

The package replicates nested document collections into relational tables, prepares,
stages, snapshots and scores survey answers, publishes rows to a message topic and
lands them again with Structured Streaming, and runs the shop and survey reports
built on those tables.  Everything is expressed with DataFrame and SQL operations so
that Catalyst plans it and executors do the work.

Layout:

* ``rivulet.functions``  -- Column expressions (time parsing, flags, scorecards, JSON).
* ``rivulet.operators``  -- DataFrame operators (latest-by-key, ordered scans,
  row numbering, top-k with ties, graph algorithms, sketches).
* ``rivulet.sources`` / ``rivulet.sinks`` -- readers and writers (documents, CSV,
  topics, tables).
* ``rivulet.streaming``  -- run-until-caught-up streaming helpers and sinks.
* ``rivulet.plans``      -- the jobs and reports themselves.
"""

__version__ = "0.1.0"
