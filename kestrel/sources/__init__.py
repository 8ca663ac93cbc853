"""Readers and writers: Parquet tables, topic streams, Kafka, JDBC and text files."""
