"""eventide: event analytics on Spark DataFrames.

Clicks, logins, orders and payments are processed with composable
``DataFrame -> DataFrame`` operators: rolling and windowed aggregates, top-N
rankings, window and interval joins, reconciliation of two payment feeds,
late-data routing, keyed state, timers, sequence patterns, user-defined
functions, and file, database and message connectors.  The same operators run
on batch tables (with an explicit arrival-order column ``seq``) and, where a
``streaming`` job exists, on Structured Streaming inputs.
"""

__version__ = "0.1.0"
