"""Drug-mention graph and sales analytics on Apache Spark.

The package turns raw delivered files (CSV lines, JSON-array files) into typed
tables with a reject table beside each, matches a drug dictionary against
publication and clinical-trial titles, builds a nested mention graph per drug,
and answers journal and sales reports.  Every job is a composition of
DataFrame operations, so Catalyst plans it and executors run it.

Sub-packages:

* ``functions`` - column expressions (CSV field splitting, cleaning, dates,
  JSON repair).
* ``sources`` - reading raw tables and files, writing tables and exports.
* ``operators`` - DataFrame-to-DataFrame building blocks (ingest, mention
  matching, graph assembly, reports, sales, change capture).
* ``plans`` - end-to-end jobs that read inputs and write outputs.
* ``streaming`` - Structured Streaming versions of ingest and reports.
"""

__version__ = "0.1.0"
