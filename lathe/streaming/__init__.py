"""Incremental versions of the counting jobs.

A stream of appended files is aggregated in micro-batches. Spark keeps the totals in the
state of the stream and the offsets in its checkpoint, and each batch writes the table of
all totals anew, so a restart after any failure neither loses nor repeats rows.
"""
