"""Card and loan analytics on Spark.

The package cleans a retail bank's customer, branch, transaction and loan
extracts, loads them into warehouse tables and answers billing, spending,
ranking, data-quality and loan questions as DataFrame operations.

Layout:

* ``functions``: column expressions (cleaning rules) and parameter checks;
* ``operators``: DataFrame-in, DataFrame-out reports, analytics, quality
  checks, change requests, sketches, households and the approval model;
* ``sources``: readers of the extracts, the JSON feed, API payloads, URLs
  and JDBC tables;
* ``plans``: jobs of ``(spark, folder)``, the versioned warehouse store and
  model training;
* ``streaming``: Structured Streaming jobs over arriving extract files.

Importing the package starts nothing: every function takes DataFrames (or a
SparkSession and a folder) and returns a lazy DataFrame, except the few jobs
whose purpose is to write a table.  ``python -m cardwise JOB FOLDER`` runs one
job from the command line.
"""

__version__ = "0.2.0"
