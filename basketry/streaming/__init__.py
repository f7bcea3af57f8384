"""Structured Streaming versions of the order and session jobs.

Each job reads its table as a file stream, keeps its progress and state in a
checkpoint folder, and writes a result table.  Restarting a job with the
same checkpoint folder resumes after the last committed micro-batch, so no
row is lost or counted twice.  No watermark is used: the jobs must accept
rows that arrive days late, so their state is kept for every key (a
RocksDB state store keeps that state on disk at scale).
"""
