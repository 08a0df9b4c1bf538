"""Retail sales and assortment analytics on Spark.

The package answers questions about a chain of coffee shops from two kinds
of records: listings (which branch offers which beverage, per supplier
source) and sales (how many consumers a beverage had, per source).  It also
ingests the raw delivered files those tables come from, member records as
JSON lines and free-text memos.

Layout:

* ``functions`` - column expressions (name parts, tokens, line rules).
* ``sources``   - readers for the raw inputs: tables, delivered lines,
  JSON documents, text files, delimited files.
* ``operators`` - DataFrame-to-DataFrame analyses; they never collect rows.
* ``plans``     - jobs that read a folder of tables, compose operators and
  write reports or managed tables.
* ``streaming`` - Structured Streaming versions of the running totals and
  the incremental file load.
"""

__version__ = "0.1.0"
