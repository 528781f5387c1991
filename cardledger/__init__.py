"""Card-payment analytics on Apache Spark.

The library loads a card-payments star schema (transactions, companies, users,
cards and products), checks its keys, references and declared text lengths,
applies row and column corrections, and answers business questions about sales,
companies, users, cards and products.  Every job is a DataFrame transformation:
Spark plans, partitions and shuffles the work, so the same code runs on a laptop
and on a cluster.

Layout:

* ``schemas`` - typed table layouts, keys, references and declared lengths.
* ``sources`` - reading the tables, delimited files and incremental file drops.
* ``functions`` - column expressions shared by the jobs (money, product lists,
  coordinates).
* ``operators`` - reusable table operations: corrections, integrity checks,
  top-N per key, connected components, writes.
* ``plans`` - the analyses themselves, grouped by subject.
* ``streaming`` - Structured Streaming versions of the live analyses.
* ``jobs`` - one entry point per analysis taking ``(spark, tables_dir)``.
* ``session`` - the shared folder jobs write below (``spark.checkpoint.dir``).
"""
