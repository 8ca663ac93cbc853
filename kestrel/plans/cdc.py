"""Jobs over the change-capture topic of the loan database (``loan_binlog``)."""

from __future__ import annotations

from pyspark.sql import functions as F

from kestrel.operators import cdc
from kestrel.functions.times import epoch_millis_to_instant
from kestrel.sources.tables import read_topic_table


def decoded(spark, data_dir, header_only=False):
    """Distinct change messages with their parsed envelope (header members only, if asked)."""
    fields = cdc.ENVELOPE_HEADER_FIELDS if header_only else cdc.ENVELOPE_FIELDS
    return cdc.decode(cdc.distinct_messages(read_topic_table(spark, data_dir, "loan_binlog"), ["msg_value"]),
                      fields)


def parsed_in_place(spark, data_dir):
    """Every stored message row parsed where it is read (header members only), copies included.

    Jobs built on this make their small output distinct on the message key instead of
    shuffling raw payloads to de-duplicate them first; copies are identical, so the result
    is the same.
    """
    raw = read_topic_table(spark, data_dir, "loan_binlog").select(*cdc.MESSAGE_KEY, "msg_value")
    return cdc.decode(raw, cdc.ENVELOPE_HEADER_FIELDS)


def images_in_place(spark, data_dir):
    """Row images of every stored message row, copies included (parsed where read)."""
    raw = read_topic_table(spark, data_dir, "loan_binlog").select(*cdc.MESSAGE_KEY, "msg_value")
    return cdc.row_images(cdc.decode(raw))


def images(spark, data_dir):
    return cdc.row_images(decoded(spark, data_dir))


def cdc_event_type(spark, data_dir):
    return cdc.event_types(parsed_in_place(spark, data_dir)).distinct()


def cdc_quarantine(spark, data_dir):
    return cdc.quarantine(parsed_in_place(spark, data_dir)).distinct()


def cdc_row_images(spark, data_dir):
    return images(spark, data_dir).select(*cdc.ROW_KEY, "row_image")


def cdc_select_fields(spark, data_dir):
    return cdc.select_fields(images_in_place(spark, data_dir)).distinct()


def cdc_change_rows(spark, data_dir):
    return cdc.change_rows(images(spark, data_dir))


def change_type_statistics(spark, data_dir):
    return cdc.change_type_statistics(parsed_in_place(spark, data_dir))


def deduplicated_images(spark, data_dir):
    return cdc.delivery_dedup(images(spark, data_dir))


def cdc_delivery_dedup(spark, data_dir):
    return deduplicated_images(spark, data_dir).select(
        *cdc.ROW_KEY, "table_name", "change_type",
        epoch_millis_to_instant(F.col("es")).alias("event_time"), "row_image")


def cdc_ddl_events(spark, data_dir):
    return cdc.ddl_events(parsed_in_place(spark, data_dir)).distinct()


def cdc_schema_drift(spark, data_dir):
    return cdc.schema_drift(parsed_in_place(spark, data_dir))


def cdc_capture_lag(spark, data_dir):
    return cdc.capture_lag(parsed_in_place(spark, data_dir))


def cdc_changed_columns(spark, data_dir):
    return cdc.changed_columns(images_in_place(spark, data_dir)).distinct()
