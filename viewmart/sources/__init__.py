"""Data sources: the Kafka topic, saved topic logs and Parquet datasets."""
