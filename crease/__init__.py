"""crease: ball-by-ball cricket analytics on Apache Spark.

The package turns a scoring feed's four tables (deliveries, matches, player
appearances and players) into cleaned, enriched DataFrames and a set of
reports.  Every operator is a DataFrame-to-DataFrame function built from
Spark's own expressions, so the same code runs on a laptop and on a cluster.

Sub-packages:

* ``crease.sources``   - schemas, CSV readers, Parquet table loading, SQL views
* ``crease.functions`` - reusable column expressions (legal ball, clean name...)
* ``crease.operators`` - filters, derived columns, joins, aggregates, top-k
* ``crease.plans``     - reports and jobs composed from the operators
* ``crease.streaming`` - Structured Streaming versions of the live reports
"""

__version__ = "0.1.0"
