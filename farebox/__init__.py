"""farebox: a taxi-trip lakehouse on Apache Spark.

Raw trip feeds (yellow, green and for-hire) and zone reference snapshots are landed
incrementally (bronze), conformed, validated and deduplicated across runs (silver), and
shaped into a star schema with Type 1 and Type 2 slowly changing zone dimensions (gold).
Analytics queries read the gold tables.

Subpackages:

- ``functions``: column expressions (date keys, labels, money sums, id parsing).
- ``operators``: generic DataFrame operators (conform, keyed dedup, SCD, star joins,
  sketches, regression) that work on any table with the right columns.
- ``sources``: landing of files, change logs and atomic table writes.
- ``streaming``: Structured Streaming jobs.
- ``plans``: the taxi pipeline and its queries, composed from the above.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
