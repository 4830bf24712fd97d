-- Final state of the streamed per-box counts: the batch counts.
<<ingest_counts_by_zone>>
