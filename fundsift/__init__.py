"""fundsift: audited cleaning and analysis of messy funding-deal feeds on Apache Spark.

The library turns raw, all-text deal lines (as they land from outside feeds) into a
typed, de-duplicated deals table, audits its quality, stores it with a run history and
answers grouped, trend and top-k questions about it.  Every step is a plain
``Column -> Column`` or ``DataFrame -> DataFrame`` function built from native Spark
expressions, so Catalyst plans the whole job and nothing row-shaped runs in Python.

Subpackages
-----------
functions  column expressions: white space, null tokens, title case, money, dates, hashing
sources    reading the landed tables and CSV files, header parsing
operators  cleaning, quality audit, insights, exact and approximate statistics, graphs
plans      whole jobs: the ETL run, stored-table maintenance, one function per query
streaming  Structured Streaming versions of ingest and running totals
"""

__version__ = "0.1.0"
