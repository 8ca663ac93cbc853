"""Change-capture decoding: envelopes -> typed change rows, quarantine and audits.

A change message is one (topic, part_id, msg_offset); copies of a message are identical,
so one survivor per key is enough. Decoding is a projection (``from_json`` inside whole-stage
codegen) and row unwrapping a ``posexplode``; nothing here leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.json import ENVELOPE_FIELDS, ENVELOPE_HEADER_FIELDS, elements, parse_once, reject_reason
from kestrel.functions.times import (MICROS_PER_HOUR, epoch_millis_to_instant, offset_date,
                                     parse_wall_clock)

MESSAGE_KEY = ["topic", "part_id", "msg_offset"]
ROW_KEY = MESSAGE_KEY + ["row_index"]
DATABASE_UTC_OFFSET_HOURS = 8


def distinct_messages(messages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (topic, part_id, msg_offset), keeping ``columns`` (default: all).

    Redelivered copies are identical rows, so a hash ``distinct`` over the kept columns is
    the same as de-duplicating on the message key -- and, unlike ``dropDuplicates`` with
    string columns, it stays a hash aggregate with map-side combining instead of a sort.
    Pass only the columns a job needs so the scan stays narrow.
    """
    keep = list(dict.fromkeys(MESSAGE_KEY + list(columns))) if columns else messages.columns
    return messages.select(*keep).distinct()


def decode(messages: DataFrame, fields: str = ENVELOPE_FIELDS) -> DataFrame:
    """Attach the parsed envelope (``env``) and, for unreadable payloads, a ``reason``.

    ``fields`` may be ``ENVELOPE_HEADER_FIELDS`` when only header members are read; the
    readability verdict is the same either way.
    """
    return (parse_once(messages, F.col("msg_value"), fields, "env")
            .withColumn("reason", reject_reason(F.col("msg_value"), F.col("env"))))


def readable(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNull())


def quarantine(decoded: DataFrame) -> DataFrame:
    """Messages that are not one JSON object, with reason 'null', 'empty' or 'malformed'."""
    return (decoded.where(F.col("reason").isNotNull())
            .select(*MESSAGE_KEY, "reason", "msg_value"))


def event_types(decoded: DataFrame) -> DataFrame:
    return readable(decoded).select(*MESSAGE_KEY, F.col("env.type").alias("change_type"))


def _envelope_columns() -> list[Column]:
    return [F.col("env.type").alias("change_type"),
            F.col("env.database").alias("db_name"),
            F.col("env.table").alias("table_name"),
            F.col("env.es").alias("es"),
            F.col("env.ts").alias("ts")]


def row_images(decoded: DataFrame) -> DataFrame:
    """One row per element of ``data``: row_index, row_image and the matching ``old`` element.

    Missing, NULL or empty ``data`` (DDL messages) gives no rows; values stay intact. An element
    that is no object has a NULL image.
    """
    data, old = (elements(F.col("msg_value"), name, F.col(f"env.{name}")) for name in ("data", "old"))
    exploded = readable(decoded).select(
        *MESSAGE_KEY, *_envelope_columns(), old.alias("_old"), F.posexplode(data).alias("row_index", "row_image"))
    return (exploded
            .withColumn("old_image", F.get(F.col("_old"), F.col("row_index")))
            .drop("_old"))


def image_value(name: str, image: str = "row_image") -> Column:
    """Exact, case-sensitive lookup of one column of a row image (NULL when absent)."""
    return F.try_element_at(F.col(image), F.lit(name))


def select_fields(images: DataFrame) -> DataFrame:
    return images.select(
        *ROW_KEY,
        image_value("APP_CODE").alias("app_code"),
        parse_wall_clock(image_value("first_submit")).alias("first_submit"),
        parse_wall_clock(image_value("LOAN_TIME")).alias("loan_time"),
        image_value("STATUS").alias("status"))


def change_rows(images: DataFrame) -> DataFrame:
    """The stored change table: positions, envelope members, images and key fields typed."""
    return images.select(
        *ROW_KEY, "change_type", "db_name", "table_name",
        epoch_millis_to_instant(F.col("es")).alias("event_time"),
        epoch_millis_to_instant(F.col("ts")).alias("capture_time"),
        "row_image", "old_image",
        image_value("APP_CODE").alias("app_code"),
        image_value("STATUS").alias("status"),
        parse_wall_clock(image_value("first_submit")).alias("first_submit"),
        parse_wall_clock(image_value("LOAN_TIME")).alias("loan_time"))


def change_type_statistics(decoded: DataFrame) -> DataFrame:
    """Messages and changed rows per (table, change type, day of the change at UTC+8).

    Works on de-duplicated or raw decoded messages: the per-message facts are made
    distinct on the message key first (copies are identical), so only small rows shuffle.
    """
    data = F.col("env.data")
    rows = F.when(data.isNotNull(), F.size(data)).otherwise(F.lit(0))
    event_date = offset_date(epoch_millis_to_instant(F.col("env.es")), DATABASE_UTC_OFFSET_HOURS)
    per_message = (readable(decoded)
                   .select(*MESSAGE_KEY, F.col("env.table").alias("table_name"),
                           F.col("env.type").alias("change_type"), event_date.alias("event_date"),
                           rows.alias("_rows"))
                   .distinct())
    return (per_message.groupBy("table_name", "change_type", "event_date")
            .agg(F.count(F.lit(1)).alias("messages"), F.sum("_rows").cast("bigint").alias("changed_rows")))


def canonical_image(image: str = "row_image") -> Column:
    """A groupable, order-independent form of a map (maps cannot be grouping keys)."""
    return F.array_sort(F.map_entries(F.col(image)))


def delivery_dedup(images: DataFrame) -> DataFrame:
    """Drop rows repeating an earlier row of the same partition (same table, type, es, image).

    Repeats are redeliveries and capture replays at later offsets. The earliest
    (msg_offset, row_index) of each group survives, carried through the aggregate by
    ``min_by`` so no join back is needed. Images are compared by a digest, so each is shuffled
    once. Groups are single changes, so no key is hot.
    """
    columns = images.columns
    earliest = F.min_by(F.struct(*columns), F.struct("msg_offset", "row_index")).alias("_row")
    return (images
            .groupBy("topic", "part_id", "table_name", "change_type", "es",
                     F.md5(F.to_json(canonical_image())).alias("_digest"))
            .agg(earliest)
            .select(*[F.col("_row")[c].alias(c) for c in columns]))


def ddl_events(decoded: DataFrame) -> DataFrame:
    return (readable(decoded)
            .where(F.col("env.isDdl") == F.lit(True))
            .select(*MESSAGE_KEY,
                    epoch_millis_to_instant(F.col("env.es")).alias("event_time"),
                    F.col("env.table").alias("table_name"),
                    F.col("env.sql").alias("ddl_sql")))


def schema_drift(decoded: DataFrame) -> DataFrame:
    """(table, column, declared type) with first/last time seen and the number of messages."""
    declared = (readable(decoded)
                .where(F.col("env.mysqlType").isNotNull())
                .select(*MESSAGE_KEY, F.col("env.table").alias("table_name"), F.col("env.es").alias("es"),
                        F.explode(F.col("env.mysqlType")).alias("column_name", "mysql_type"))
                .distinct())
    return (declared.groupBy("table_name", "column_name", "mysql_type")
            .agg(epoch_millis_to_instant(F.min("es")).alias("first_seen"),
                 epoch_millis_to_instant(F.max("es")).alias("last_seen"),
                 F.count(F.lit(1)).alias("messages")))


def capture_lag(decoded: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Commit-to-capture lag per hour of the commit: exact count and max, approximate p50/p95.

    ``percentile_approx`` keeps a bounded sketch per group, so an hour of any size costs a
    fixed amount of memory; ``accuracy`` bounds the rank error at messages / accuracy.
    """
    es, ts = F.col("env.es"), F.col("env.ts")
    hour_ms = MICROS_PER_HOUR // 1000
    lags = (readable(decoded)
            .where(es.isNotNull() & ts.isNotNull())
            .select(*MESSAGE_KEY, epoch_millis_to_instant(es - F.pmod(es, F.lit(hour_ms))).alias("event_hour"),
                    (ts - es).alias("lag_ms"))
            .distinct())
    q = F.percentile_approx("lag_ms", [0.5, 0.95], accuracy)
    return (lags.groupBy("event_hour")
            .agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"), F.max("lag_ms").alias("max_lag_ms"))
            .select("event_hour", "messages", F.col("_q")[0].alias("p50_lag_ms"),
                    F.col("_q")[1].alias("p95_lag_ms"), "max_lag_ms"))


def changed_columns(images: DataFrame) -> DataFrame:
    """Each column an UPDATE reports as modified, with previous and new text values."""
    return (images
            .where((F.col("change_type") == "UPDATE") & F.col("old_image").isNotNull())
            .select(*ROW_KEY, image_value("APP_CODE").alias("app_code"), "row_image",
                    F.explode("old_image").alias("column_name", "old_value"))
            .select(*ROW_KEY, "app_code", "column_name", "old_value",
                    F.try_element_at(F.col("row_image"), F.col("column_name")).alias("new_value")))
