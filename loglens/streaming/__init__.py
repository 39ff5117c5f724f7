"""Live detection on Structured Streaming (file source + ``foreachBatch``)."""
