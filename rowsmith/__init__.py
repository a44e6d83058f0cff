"""rowsmith: analytics on Spark DataFrames.

Film-rental reporting, census statistics, ordered-series and matrix jobs,
written as plain DataFrame-to-DataFrame functions so Catalyst can plan them.

Subpackages:
  sources    readers with declared schemas, CSV and text loaders, table sinks
  functions  column expressions (rounding, bins, durations, percentages)
  operators  reusable relational, statistical, sequence and matrix operators
  plans      the reports, each a function of (spark, data_dir)
  streaming  Structured Streaming jobs over the rental and payment feeds
"""

__version__ = "0.1.0"
