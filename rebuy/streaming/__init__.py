"""Structured Streaming and incremental versions of the core tables.

Receipt lines arrive as a stream; the jobs keep their state in Spark's
checkpointed state store and write every micro-batch's updated rows under the
job's folder, keyed by batch id so a replayed batch overwrites itself.  The
current table is read from those updates.
"""
