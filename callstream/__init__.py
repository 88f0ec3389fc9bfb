"""callstream: call-centre feed analytics on Spark.

Batch and streaming jobs over raw call records, lifecycle events and agent
status events: decoding and validation, per-company KPIs in time windows,
call rebuilding, interval joins, load generation and serving-table delivery.
Everything is written with the DataFrame / SQL API so that Catalyst plans the
work and the same operators serve batch and Structured Streaming input.
"""

__version__ = "0.1.0"
