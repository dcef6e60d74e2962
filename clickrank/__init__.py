"""clickrank: trending items and pages from clickstreams and web access logs, on Spark.

The library turns raw behaviour lines, topic messages and access-log lines into
typed event tables, counts events per key over sliding event-time windows and
ranks the top N keys of every window.  The same operators run as batch jobs and
as Structured Streaming queries.

Layout:

- ``functions``: column expressions (line parsing, window arithmetic, text).
- ``sources``: readers and writers for line tables, files and topics.
- ``operators``: DataFrame-in, DataFrame-out building blocks.
- ``plans``: the end-to-end batch jobs.
- ``streaming``: the Structured Streaming jobs.
"""

__version__ = "0.1.0"
