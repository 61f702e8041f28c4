"""Incremental ingestion with Structured Streaming.

Each ingest reads newly landed files with a fixed schema, applies the same
batch operators as the batch jobs inside ``foreachBatch``, and upserts the
result into a keyed Parquet table. Progress lives in the checkpoint folder,
so a restarted query resumes with the next unprocessed file. Rows carry
their delivery (and position) as a version; the upsert keeps the greatest
version per key, so replays change nothing and the final table does not
depend on batch boundaries. No watermark is used: late data is accepted at
any age, and the only state is the target table itself.
"""
