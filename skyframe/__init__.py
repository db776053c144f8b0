"""skyframe: Spark jobs over astronomical survey catalogs and text.

The package turns raw survey deliveries (headerless CSV shards described by
SQL ``CREATE TABLE`` text) and typed detection/object tables into per-object
statistics, sky zoning, cross-matches, quality reports and text statistics.
Every job is a lazy DataFrame plan; only writers and explicit actions run it.

Layout:

* ``skyframe.sources``   readers and writers (tables, DDL-typed shards, CSV)
* ``skyframe.functions`` column expressions (sky geometry, words, photometry)
* ``skyframe.operators`` DataFrame-to-DataFrame building blocks
* ``skyframe.plans``     the jobs, each ``job(spark, folder)`` -> DataFrame
* ``skyframe.streaming`` Structured Streaming versions of the detection jobs
"""

__version__ = "0.1.0"
