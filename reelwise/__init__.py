"""reelwise: viewing analytics and movie recommendations on Apache Spark.

Playback events are ingested (batch or Structured Streaming), validated and
stored in a day-partitioned event table. From the events the library derives
watch time per viewer and movie, divides it by the movie's duration, trains an
ALS model on those ratios and publishes each user's best unseen movies plus a
popularity list for anonymous visitors. A set of progress reports answers the
usual "top movies / top users" questions over a report table.

Modules:

* ``functions``  column expressions (UUID canonical form, hash draws, codecs)
* ``sources``    readers and writers (Parquet stages, CSV, JDBC, topic, history)
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      jobs that wire tables to operators, one per published query
* ``streaming``  Structured Streaming ingest and incremental watch time
"""

__version__ = "0.1.0"
