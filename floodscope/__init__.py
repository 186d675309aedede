"""floodscope: flood detection and traffic analytics over web-server access logs, on Spark.

The library is a set of DataFrame -> DataFrame functions.  ``functions`` holds column
expressions (the access-log grammar, UTF-8 decoding, time buckets, topic routing),
``sources`` and ``sinks`` read and write tables, topic stores and log trees,
``operators`` composes them into reusable steps (dedupe, parse, gate, count, flag,
windows, sessions, sketches, graph labelling), ``plans`` holds one job per report, and
``streaming`` runs the same steps as Structured Streaming queries.
"""

__version__ = "0.1.0"
