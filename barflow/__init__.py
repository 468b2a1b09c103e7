"""barflow: market price bars as Spark DataFrame jobs.

The package ingests and cleans open/high/low/close/volume bars in batch and as
streams, derives rolling technical indicators and price-rise labels for any
number of symbols, trains and evaluates gradient-boosted classifiers, scores
scoring requests into an append-only prediction table and answers lookups
against it.

Layout:

* ``functions``  column expressions (rounding, calendar keys, parsing, JSON)
* ``sources``    table schemas, readers and writers
* ``operators``  DataFrame-in, DataFrame-out building blocks
* ``plans``      whole jobs over a folder of tables, one function per job
* ``streaming``  Structured Streaming versions of the recurring jobs
"""

__version__ = "0.1.0"
