"""kestrel: Spark jobs for message topics, loan change capture and sales hierarchies.

The package is organised by role:

* ``sources``   -- readers and writers (Parquet tables, topic replays, Kafka, JDBC, text files)
* ``functions`` -- column expressions (JSON envelopes, strict time parsing, typed conversion)
* ``operators`` -- DataFrame -> DataFrame transformations, batch or streaming
* ``streaming`` -- long-running Structured Streaming jobs with checkpoints and sinks
* ``plans``     -- named jobs that read a folder of tables and return a result DataFrame
"""

__version__ = "0.1.0"
