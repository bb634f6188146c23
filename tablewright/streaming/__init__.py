"""Structured Streaming jobs.

* ``feed``    - the till feed: current order lines kept by a stateful
  operator, running rollups corrected by amendments, late-delivery
  quarantine.
* ``landing`` - incremental loading of landed workbook archives and CSV
  exports, each file once across restarts.

Every sink writes a micro-batch under its batch id, replacing what a failed
attempt of the same batch left, so a restarted query converges to the same
tables.  Checkpoints live under the session's ``spark.checkpoint.dir``.
"""
