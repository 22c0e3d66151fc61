"""Structured Streaming jobs over the landing feed.

Sources are folders of landed feed files (Parquet with the feed columns).
Outputs are exactly-once across stops and restarts:

* appended rows go to one folder per micro-batch, written with overwrite,
  so a batch replayed after a failure replaces its own earlier attempt;
* running aggregates keep their state in the query checkpoint and are
  upserted into a versioned table, version = batch id.
"""
