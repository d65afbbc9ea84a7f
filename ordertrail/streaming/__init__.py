"""Structured Streaming versions of the order, dimension and review jobs.

Sources are folders of raw extract files read in file order. Every query keeps
its progress in a checkpoint folder under the shared folder, so a stopped
query restarted with the same checkpoint resumes after its last committed
batch. Append-only outputs use Spark's file sink (exactly once through its
sink log); stateful outputs write each batch's changed keys to a
``batch_id`` partition that a replayed batch overwrites, and readers take the
newest row per key.
"""
