"""Input sources: Kafka topics, and Parquet exports of topics and logs."""
