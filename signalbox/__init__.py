"""signalbox: railway-operations feeds turned into typed, enriched tables on Spark.

The package turns a timetable log, three reference files and two live logs of
JSON envelopes into lookup tables, a versioned activation history and the
movement, cancellation, reinstatement and signalling event tables. Every step
is a DataFrame-to-DataFrame function, so the same code runs as a batch
backfill or inside a Structured Streaming micro-batch.

Subpackages:

* ``functions``  column expressions (JSON access, epoch parsing, code decoding)
* ``operators``  generic building blocks (unnesting, keyed reductions,
  point-in-time joins, conforming to a schema)
* ``sources``    readers for logs, files and lookup CSVs, and offset bounds
* ``sinks``      keyed upserts, appends, buckets, retention, publishing
* ``plans``      the rail tables and the reports built on them
* ``streaming``  restartable streaming jobs over the same plans
"""

from signalbox.session import build_session, work_dir, new_run_dir

__all__ = ["build_session", "work_dir", "new_run_dir"]
