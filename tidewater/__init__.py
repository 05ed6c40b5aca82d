"""tidewater: slowly changing dimension loading and dictionary redaction on Spark.

The library is a set of plain functions over DataFrames:

* ``functions``  column expressions (digests, text rendering, tokenising patterns)
* ``operators``  DataFrame -> DataFrame transforms (Type 1 / Type 2 merges, change
  classification, history checks, data-quality reports, entity tagging and redaction)
* ``sources``    delimited-file parsing, load manifests and catalog tables
* ``plans``      multi-step jobs: manifest-driven loads and the named jobs over a
  folder of source tables
* ``streaming``  Structured Streaming versions of the note redaction and file ingest

Nothing here creates a SparkSession; callers pass their own.
"""

__version__ = "0.1.0"
