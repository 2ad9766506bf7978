"""quotelake: market-data ingestion on Spark.

The package builds symbol universes from explicit lists or constituents pages,
fetches or computes open/high/low/close/volume bars, reshapes and cleans
provider responses, encodes bars as JSON topic messages and lands topic
streams as JSON and Parquet in an hourly partitioned lake.  Every step is a
DataFrame or Structured Streaming operator, so the same code runs on a laptop
and on a cluster.

Layout:

* ``functions`` - column expressions (message codecs, time formatting, HTML cells).
* ``sources``   - table, topic and lake readers.
* ``operators`` - DataFrame -> DataFrame steps (universe, vendor shaping, bars, audits).
* ``plans``     - whole jobs over a folder of tables, one function per job.
* ``streaming`` - the lake sink and the streaming jobs.
"""

__version__ = "0.1.0"
