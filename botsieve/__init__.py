"""botsieve: click-stream bot detection on Spark.

Events (an epoch time, a category, a client address and an action) are
profiled per address over sliding, tumbling, hour-aligned or idle-closed
windows.  A profile is flagged as a bot when it makes too many requests,
clicks far more than it views, or visits too many categories.  Every profile
can be kept in a Parquet registry and every bot put on an expiring blocklist,
on stored tables and on Structured Streaming sources alike.

Sub-packages:

* ``sources``   - stored tables, topic-shaped streams and collector log files
* ``functions`` - column expressions: decoding, counters, buckets, rules, text
* ``operators`` - DataFrame -> DataFrame building blocks
* ``sinks``     - registry, blocklist, console, key-value and topic writers
* ``streaming`` - Structured Streaming detection jobs
* ``plans``     - end-to-end jobs that read a folder of tables and return a result
"""

__version__ = "0.1.0"
