"""lakeprobe: profile, label and analyse a lake of untyped tables with Spark.

The package is organised by what each layer does:

* ``sources``   - readers for the lake tables, lexicon tables, manifests and
  archived reports, plus the writers for JSON reports.
* ``functions`` - Column-level building blocks (text folding, cell typing,
  date parsing, string similarity).  They are pure Spark expressions.
* ``operators`` - DataFrame-to-DataFrame transformations: profiling,
  lexicon matching, semantic detectors, labelling, report analytics,
  label evaluation and service-request analytics.
* ``plans``     - end-to-end jobs with the signature ``(spark, folder)`` that
  read the input tables from a folder and return the result DataFrame.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.4.0"
