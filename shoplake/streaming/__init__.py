"""Checkpointed Structured Streaming jobs.

Every job takes a checkpoint folder and a trigger. Sinks are exactly-once:
either Spark's file sink (its commit log lists the files of every batch), or
a ``foreachBatch`` writer whose output is tagged with the batch id so that a
batch replayed after a failure is written once. Stopping a job and starting it
again with the same checkpoint resumes where it left off.
"""
