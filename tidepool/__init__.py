"""tidepool: warehouse, clickstream and log analytics as Spark DataFrame jobs.

The library is organised as

* ``tidepool.functions``  column expressions (dates, IP numbers, field splitting);
* ``tidepool.sources``    readers and writers (tables, text, partitions, topics, JDBC);
* ``tidepool.operators``  DataFrame -> DataFrame jobs (member metrics, order reports,
  versioned dimensions, sequences, logs, vectors, graphs, text);
* ``tidepool.streaming``  Structured Streaming jobs over message topics;
* ``tidepool.plans``      ready-made jobs that bind the operators to a folder of tables.
"""

__version__ = "0.1.0"
