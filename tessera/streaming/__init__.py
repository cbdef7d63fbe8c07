"""Structured Streaming jobs that keep a result current as files arrive.

Every job reads a folder of arriving Parquet files (or one table file) with
the table's declared schema, records its progress in a checkpoint folder so
a restarted run resumes without losing or repeating files, and publishes its
result after each micro-batch into a folder named by the batch id; a retried
batch overwrites its own folder. The final result is the newest published
batch.
"""
