"""Jobs over text files waiting to be published (``text_files``: file_name, content)."""

from __future__ import annotations

from kestrel.operators import files
from kestrel.sources.tables import read_table


def _files(spark, data_dir):
    return read_table(spark, data_dir, "text_files").select("file_name", "content")


def text_lines_scan(spark, data_dir):
    return files.split_lines(_files(spark, data_dir))


def keyed_fanout(spark, data_dir, pairs=files.DEFAULT_PAIRS):
    return files.keyed_fanout(files.split_lines(_files(spark, data_dir)), pairs)


def json_lines_split(spark, data_dir):
    return files.json_lines(files.split_lines(_files(spark, data_dir)))


def json_lines_load(spark, data_dir, rejects_path=None):
    """Typed JSON-lines records; with ``rejects_path`` the rejected lines (file, line, text) are written there."""
    good, rejected = json_lines_split(spark, data_dir)
    if rejects_path:
        rejected.write.mode("overwrite").parquet(rejects_path)
    return good


def chat_export_load(spark, data_dir, rejects_path=None):
    """Chat messages of the exported files; with ``rejects_path`` lines that belong to none are written there."""
    messages, rejected = files.chat_messages(files.split_lines(_files(spark, data_dir)))
    if rejects_path:
        rejected.write.mode("overwrite").parquet(rejects_path)
    return messages


def publish_file_lines(spark, data_dir, bootstrap_servers, topic, producer_options=None):
    """Publish every line of every file unkeyed, then count the copies read back per text.

    Needs a reachable Kafka cluster and Spark's Kafka connector on the classpath.
    """
    from kestrel.operators import publish
    from kestrel.sources import topics
    lines = files.split_lines(_files(spark, data_dir))
    topics.publish(publish.line_messages(lines), bootstrap_servers, topic, producer_options)
    return publish.copies(topics.read_topic_range(spark, bootstrap_servers, topic))


def publish_keyed_fanout(spark, data_dir, bootstrap_servers, topic, pairs=files.DEFAULT_PAIRS,
                         partition=None, producer_options=None):
    from kestrel.operators import publish
    from kestrel.sources import topics
    lines = files.split_lines(_files(spark, data_dir))
    topics.publish(publish.fanout_messages(lines, pairs, partition), bootstrap_servers, topic, producer_options)
    return publish.copies(topics.read_topic_range(spark, bootstrap_servers, topic), keyed=True)


def publish_with_receipts(spark, data_dir, bootstrap_servers, topic, start_offsets="earliest",
                          producer_options=None):
    """Publish the lines, read the written range back from ``start_offsets`` and match receipts."""
    from kestrel.operators import publish
    from kestrel.sources import topics
    lines = files.split_lines(_files(spark, data_dir)).cache()
    topics.publish(publish.line_messages(lines), bootstrap_servers, topic, producer_options)
    landed = topics.read_topic_range(spark, bootstrap_servers, topic, start_offsets)
    return publish.receipts(lines, landed)
