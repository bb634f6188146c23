"""``DataFrame -> DataFrame`` building blocks.

* ``aggregates`` - counts, sums, ranked top/bottom-k, period summaries.
* ``profile``    - schema, NULL, blank, duplicate and numeric profiles.
* ``repair``     - peer fill, de-duplication, key enforcement and the
  ranking of rows within groups that may be arbitrarily large.
"""
