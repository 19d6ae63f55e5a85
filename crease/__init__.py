"""crease: ball-by-ball cricket data as Spark DataFrame jobs.

The package turns stored match documents (one JSON file per match) into a
cleaned match table and a delivery table, and answers batting, bowling,
result, venue and season reports over them.  Every step is a DataFrame
transformation, so the same code runs on a laptop and on a large cluster.

Layout:

* ``sources``   – reading stored files, archives, index pages, CSV and JDBC.
* ``functions`` – reusable column expressions (blank tests, file names, formats, numbers).
* ``operators`` – flattening, gap filling, ranking and statistics.
* ``plans``     – reports and whole jobs (build, publish, ingest, run all).
* ``streaming`` – incremental upkeep of the delivery and match tables.
"""
