"""Structured Streaming forms of the jobs.

Two kinds of stream live here:

* keyed running totals (running averages, rolling word counts) scan each
  micro-batch in buckets, with the totals of earlier ones as first rows;
* exact event-time windows use ``foreachBatch``: each micro-batch is joined
  with state carried from the previous batch (largest event time so far,
  open windows or sessions) and the state is written as a snapshot under the
  batch id. A retried or replayed batch overwrites its own outputs and state,
  so results are exactly once across failures and restarts.
"""
