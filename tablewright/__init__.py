"""tablewright: clean, profile and summarise tabular business records on Spark.

The package is organised by role:

* ``functions``  - column expressions (text splitting, date parsing, recodes).
* ``operators``  - ``DataFrame -> DataFrame`` building blocks (peer fill,
  de-duplication, ranking, profiles, aggregates).
* ``sources``    - readers that turn landed files into typed tables
  (CSV export lines, ZIP archives, XLSX workbooks) and table writers.
* ``plans``      - the end-to-end jobs built from the pieces above: the
  property-sale cleaning job and the pizza-sales analysis.
* ``streaming``  - Structured Streaming jobs for the till feed and for
  incrementally landing files.

Every operator is lazy: it returns a DataFrame and leaves execution to Spark.
"""

__version__ = "0.1.0"
