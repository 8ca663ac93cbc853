"""Jobs over the recorded topics (``topic_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.json import member_if_integer, member_if_number, member_if_string, object_fields, one_document, parse_once
from kestrel.operators import messages as msg
from kestrel.operators import offsets as off
from kestrel.operators import sequences as seq
from kestrel.operators import sketches
from kestrel.operators.cdc import MESSAGE_KEY, distinct_messages
from kestrel.sources.tables import read_table, read_topic_table

SENSOR_TOPIC = "sensor_feed"
FUNNEL_STEPS = ("open_app", "view_car", "submit_app", "upload_doc", "sign_contract")
DEFAULT_RESUME_PATH = "/consumers/resume_reader/offsets/app_events"


def _topics(spark: SparkSession, data_dir: str, topics=None) -> DataFrame:
    return read_topic_table(spark, data_dir, "topic_messages", topics)


def batch_value_count(spark, data_dir, length="1 day", topics=None):
    return msg.batch_value_count(msg.with_batch_id(_topics(spark, data_dir, topics), length))


def running_value_count(spark, data_dir, length="1 day", topics=None):
    return msg.running_value_count(msg.with_batch_id(_topics(spark, data_dir, topics), length))


def offset_ranges(spark, data_dir, length="1 day", topics=None):
    return msg.offset_ranges(msg.with_batch_id(_topics(spark, data_dir, topics), length))


def format_records(spark, data_dir):
    return msg.format_records(_topics(spark, data_dir))


def partition_offset_audit(spark, data_dir):
    cols = ["topic", "part_id", "msg_offset"]
    both = (read_table(spark, data_dir, "topic_messages").select(*cols)
            .unionByName(read_table(spark, data_dir, "loan_binlog").select(*cols)))
    return msg.partition_offset_audit(both)


def key_partition_spread(spark, data_dir):
    return msg.key_partition_spread(_topics(spark, data_dir))


def hot_key_share(spark, data_dir, share=0.05):
    return msg.hot_key_share(_topics(spark, data_dir), share)


def distinct_keys_approx(spark, data_dir):
    return msg.distinct_keys_approx(_topics(spark, data_dir))


def value_length_quantiles(spark, data_dir):
    return msg.value_length_quantiles(_topics(spark, data_dir))


def top_values_exact(spark, data_dir, k=10):
    return msg.top_values_exact(_topics(spark, data_dir), k)


def top_values_approx(spark, data_dir):
    return sketches.frequent_values(_topics(spark, data_dir))


def message_sample(spark, data_dir, fraction=0.01, seed=42):
    return msg.message_sample(_topics(spark, data_dir), fraction, seed)


def late_messages(spark, data_dir, threshold="5 minutes"):
    return seq.late_messages(_topics(spark, data_dir), threshold)


def lateness_allowance(spark, data_dir, allowances=(10, 60, 360, 1440, 5760)):
    """How many messages ten-minute counts would miss if they waited so many minutes for late ones."""
    return seq.lateness_allowance(_topics(spark, data_dir), read_table(spark, data_dir, "topic_arrivals"), list(allowances))


def message_sessions(spark, data_dir, gap="30 minutes"):
    return seq.message_sessions(_topics(spark, data_dir), gap)


def app_event_funnel(spark, data_dir, steps=FUNNEL_STEPS, span="7 days"):
    """How many app users get from opening the app to signing a contract, and where the others stop."""
    return seq.event_funnel(_topics(spark, data_dir, ["app_events"]), list(steps), span)


def json_documents(spark, data_dir, topic=SENSOR_TOPIC):
    """Sensor payloads as schema-free documents; members typed only by their JSON kind."""
    m = distinct_messages(_topics(spark, data_dir, [topic]), ["msg_value"])
    d = m.select("*", F.explode(F.array(one_document(F.col("msg_value")))).alias("_doc"))  # keeps the parse from being repeated
    return d.select(*MESSAGE_KEY, F.col("_doc").isNotNull().alias("valid"),
                    member_if_string(F.col("_doc"), "$.dev").alias("dev"),
                    member_if_number(F.col("_doc"), "$.lat", "double").alias("lat"),
                    member_if_number(F.col("_doc"), "$.lon", "double").alias("lon"),
                    member_if_integer(F.col("_doc"), "$.spd").alias("spd"))


def json_fields_split(spark, data_dir, topic=SENSOR_TOPIC):
    m = distinct_messages(_topics(spark, data_dir, [topic]), ["msg_value"])
    m = parse_once(m, F.col("msg_value"), "`__probe__` STRING", "_probe").withColumn("_ok", F.col("_probe").isNotNull())
    good = m.where("_ok").select(*MESSAGE_KEY, object_fields("msg_value").alias("fields"))
    rejected = m.where(~F.col("_ok")).select(*MESSAGE_KEY, "msg_value")
    return good, rejected


def json_fields(spark, data_dir, topic=SENSOR_TOPIC, rejects_path=None):
    good, rejected = json_fields_split(spark, data_dir, topic)
    if rejects_path:
        rejected.write.mode("overwrite").parquet(rejects_path)
    return good


def offset_ledger_load(spark, data_dir, rejects_path=None):
    """Resume offsets per consumer path and partition; invalid saves optionally written apart."""
    saves = read_table(spark, data_dir, "offset_saves")
    if rejects_path:
        off.parse_saves(saves)[1].write.mode("overwrite").parquet(rejects_path)
    return off.resume_offsets(saves)


def consumer_lag(spark, data_dir):
    return off.consumer_lag(read_table(spark, data_dir, "offset_saves"),
                            read_table(spark, data_dir, "topic_messages"))


def topic_resume(spark, data_dir, zk_path=DEFAULT_RESUME_PATH, start="latest"):
    return off.topic_resume(read_table(spark, data_dir, "offset_saves"), _topics(spark, data_dir),
                            zk_path, start)
