"""Structured Streaming jobs over folders where Parquet files arrive, with
checkpointed progress and state and exactly-once published results."""
