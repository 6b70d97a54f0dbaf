"""Structured Streaming twins of the batch jobs.

The streams over the request log are a ``readStream`` over the arriving files
and a ``foreachBatch`` step.  The step first admits rows: a row is late when its
event time is more than the allowed lateness before the largest event time
among *earlier rows in file order* (a per-row rule, finer than Spark's
per-batch watermark), and repeats are counted once.  Every batch commits a
marker last; a batch replayed after a failure finds its marker and is skipped,
so restarts neither lose nor repeat work.

The booking and browser-cart streams keep their state in Spark's keyed state,
with a watermark and event-time timers.
"""
