"""Loan applications rebuilt from change capture.

A *loan change* is one decoded data row of the loan table. Changes of an application are
ordered by (es, part_id, msg_offset, row_index); "latest" and "first" are ``max_by`` /
``min_by`` aggregates on that order, which combine map-side, so no application's history
is ever sorted as a whole and no join is needed to fetch the winning image.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.convert import text_to_bigint, text_to_decimal, text_to_type, value_to_text
from kestrel.functions.times import epoch_millis_to_instant, parse_wall_clock
from kestrel.operators.cdc import image_value

LOAN_TABLE = "loan_application"
APPROVED_STATUSES = ("20", "30")
OPEN_STATUSES = ("00", "10", "20")  # draft, submitted, approved
LATE_COLUMNS = [("risk_grade", T.StringType())]  # columns added to the table after the start
ORDER = ["es", "part_id", "msg_offset", "row_index"]


def change_order() -> Column:
    return F.struct(*[F.col(c) for c in ORDER])


def loan_changes(images: DataFrame, table: str = LOAN_TABLE) -> DataFrame:
    """Decoded rows of ``table`` with their order and the two application keys."""
    return (images.where(F.col("table_name") == table)
            .withColumn("app_code", image_value("APP_CODE"))
            .withColumn("loan_no", text_to_bigint(image_value("APP_NO")))
            .withColumn("_order", change_order()))


def changes_from_table(change_table: DataFrame, table: str = LOAN_TABLE) -> DataFrame:
    """Loan changes from the stored change table written by the capture job.

    Reading the stored rows instead of the raw topic skips JSON decoding entirely; the
    commit time is kept there as ``event_time`` and turns back into epoch milliseconds.
    """
    return loan_changes(change_table.withColumn("es", F.unix_millis(F.col("event_time"))), table)


def latest_by(changes: DataFrame, key: str, payload: list[str]) -> DataFrame:
    """The latest change per key, carrying ``payload`` columns (keys that are NULL ignored)."""
    return (changes.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.max_by(F.struct(*payload, "_order"), F.col("_order")).alias("_l"))
            .select(key, *[F.col("_l")[c].alias(c) for c in payload + ["_order"]]))


def payout_totals(changes: DataFrame) -> DataFrame:
    """Daily count and amount of paid-out loans at each application's latest state.

    Only the two image values the result needs travel through the latest-change aggregate,
    not the whole row image.
    """
    slim = changes.select("app_code", "_order", "change_type",
                          image_value("LOAN_TIME").alias("_loan_time"),
                          image_value("R_LOAN_AMOUNT").alias("_amount_text"))
    latest = latest_by(slim, "app_code", ["change_type", "_loan_time", "_amount_text"])
    paid = (latest.where(~F.col("change_type").eqNullSafe("DELETE"))
            .select(F.to_date(parse_wall_clock(F.col("_loan_time"))).alias("loan_date"),
                    text_to_decimal(F.col("_amount_text"), 10, 2).alias("_amount"))
            .where(F.col("loan_date").isNotNull()))
    return (paid.groupBy("loan_date")
            .agg(F.count(F.lit(1)).alias("loan_count"),
                 F.coalesce(F.sum("_amount"), F.lit(0)).cast("decimal(20,2)").alias("loan_amount")))


def _typed_image(image: Column, schema: T.StructType, key: str) -> list[Column]:
    cols = []
    for f in schema.fields:
        if f.name == key:
            continue
        cols.append(text_to_type(F.try_element_at(image, F.lit(f.name)), f.dataType).alias(f.name))
    return cols


def current_state(start: DataFrame, changes: DataFrame, as_of_ms: int | None = None,
                  key: str = "APP_NO") -> DataFrame:
    """The table after applying changes (those with es <= ``as_of_ms`` when given).

    Latest change per APP_NO wins: a DELETE removes the row, any other change replaces it
    with its image typed like the table; rows without changes keep their start values.
    One aggregate over the changes and one full outer join on the unique key.
    """
    schema = T.StructType(start.schema.fields + [T.StructField(n, t) for n, t in LATE_COLUMNS
                                                  if n not in start.columns])
    if as_of_ms is not None:
        changes = changes.where(F.col("es") <= F.lit(as_of_ms))
    # Type the image before the latest-change aggregate: a compact typed struct travels
    # through the sort instead of the whole text map.
    typed_cols = _typed_image(F.col("row_image"), schema, key)
    slim = (changes.where(F.col("loan_no").isNotNull())
            .select(F.col("loan_no").alias("_k"), "_order", "change_type",
                    F.struct(*typed_cols).alias("_img")))
    latest = (slim.groupBy("_k")
              .agg(F.max_by(F.struct("change_type", "_img"), F.col("_order")).alias("_l"))
              .select("_k", F.col("_l.change_type").alias("change_type"), F.col("_l._img").alias("_img")))
    base = start
    for n, t in LATE_COLUMNS:
        if n not in base.columns:
            base = base.withColumn(n, F.lit(None).cast(t))
    base = base.select(*[F.col(f.name) for f in schema.fields])
    joined = base.join(latest, base[key] == latest["_k"], "full_outer")
    has_change = F.col("_k").isNotNull()
    out = []
    for f in schema.fields:
        if f.name == key:
            out.append(F.coalesce(F.col("_k"), base[key]).cast(f.dataType).alias(key))
        else:
            out.append(F.when(has_change, F.col("_img")[f.name]).otherwise(base[f.name]).alias(f.name))
    return (joined.where(~(has_change & F.col("change_type").eqNullSafe("DELETE")))
            .select(*out))


def version_history(start: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version per APP_NO: 0 = start row, then each change; valid_to = next valid_from."""
    v0 = start.select(F.col("APP_NO").cast("bigint").alias("APP_NO"), F.lit(0).alias("version"),
                      F.lit(None).cast("string").alias("change_type"),
                      F.lit(None).cast("timestamp").alias("valid_from"),
                      F.col("STATUS").alias("status"),
                      F.col("R_LOAN_AMOUNT").cast("decimal(10,2)").alias("r_loan_amount"),
                      F.col("LOAN_TIME").cast("timestamp_ntz").alias("loan_time"))
    slim = (changes.where(F.col("loan_no").isNotNull())
            .select(F.col("loan_no").alias("APP_NO"), "_order", "change_type",
                    epoch_millis_to_instant(F.col("es")).alias("valid_from"),
                    image_value("STATUS").alias("status"),
                    text_to_decimal(image_value("R_LOAN_AMOUNT"), 10, 2).alias("r_loan_amount"),
                    parse_wall_clock(image_value("LOAN_TIME")).alias("loan_time")))
    by_order = Window.partitionBy("APP_NO").orderBy("_order")
    vn = slim.select("APP_NO", F.row_number().over(by_order).alias("version"), "change_type",
                     "valid_from", "status", "r_loan_amount", "loan_time")
    versions = v0.unionByName(vn)
    nxt = F.lead("valid_from").over(Window.partitionBy("APP_NO").orderBy("version"))
    return versions.select("APP_NO", F.col("version").cast("int"), "change_type", "valid_from",
                           nxt.alias("valid_to"), "status", "r_loan_amount", "loan_time")


def status_transitions(changes: DataFrame) -> DataFrame:
    moved = changes.where((F.col("change_type") == "UPDATE") & F.col("old_image").isNotNull()
                          & F.map_contains_key(F.col("old_image"), F.lit("STATUS")))
    return (moved.select(image_value("STATUS", "old_image").alias("from_status"),
                         image_value("STATUS").alias("to_status"))
            .groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions")))


def status_durations(changes: DataFrame) -> DataFrame:
    """How long applications stay in a status: entries, finished stays and exact percentiles of these.

    An application enters a status when it is inserted or its status changes, and leaves it at its next
    entry or deletion. Commit times are whole seconds, so a status has no more different durations than
    the stream has seconds.
    """
    old, new = image_value("STATUS", "old_image"), image_value("STATUS")
    changed = F.coalesce(F.map_contains_key(F.col("old_image"), F.lit("STATUS")), F.lit(False)) & ~old.eqNullSafe(new)
    enters = (F.col("change_type") == "INSERT") | (F.col("change_type") == "UPDATE") & changed
    events = (changes.where(F.col("app_code").isNotNull())
              .select("app_code", "_order", "es", new.alias("status"), enters.alias("enters"))
              .where(F.col("enters") | (F.col("change_type") == "DELETE")))
    following = F.lead(F.struct("es")).over(Window.partitionBy("app_code").orderBy("_order"))
    stays = events.withColumn("next", following).where("enters").withColumn("ms", F.col("next.es") - F.col("es"))
    rank = lambda share: F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY ms)").cast("bigint")
    return stays.groupBy("status").agg(F.count("*").alias("entered"), F.count("next").alias("finished"),
                                       rank(0.5).alias("median_ms"), rank(0.9).alias("p90_ms"))


def status_daily(start: DataFrame, changes: DataFrame, first_day: dt.date, last_day: dt.date,
                 utc_offset_hours: int = 8) -> DataFrame:
    """Applications and approved amount in each status at the end of every day.

    Each version of an application counts from the day it came until the day another took its place. Only
    the comings and goings per day and status are summed up over time, never a row per application and day.
    """
    epoch = dt.date(1970, 1, 1)
    first, end = (first_day - epoch).days, (last_day - epoch).days + 1
    day = F.floor((F.col("es") + utc_offset_hours * 3_600_000) / 86_400_000).cast("int")
    versions = (changes.where(F.col("loan_no").isNotNull() & F.col("es").isNotNull())
                .select(F.col("loan_no").alias("no"), "_order", day.alias("day"), (F.col("change_type") != "DELETE").alias("stands"),
                        image_value("STATUS").alias("status"), text_to_decimal(image_value("R_LOAN_AMOUNT"), 10, 2).alias("amount"))
                .unionByName(start.select(F.col("APP_NO").cast("bigint").alias("no"), F.lit(first - 100_000).alias("day"), F.lit(True).alias("stands"),
                                          F.col("STATUS").alias("status"), F.col("R_LOAN_AMOUNT").cast("decimal(10,2)").alias("amount")),
                             allowMissingColumns=True))
    until = F.lead("day").over(Window.partitionBy("no").orderBy(F.col("_order").asc_nulls_first()))
    spans = (versions.withColumn("until", F.least(F.coalesce(until, F.lit(end)), F.lit(end)))
             .withColumn("day", F.greatest("day", F.lit(first)))
             .where(F.coalesce("stands", F.lit(True)) & (F.col("day") < F.col("until"))))
    moves = (spans.select("status", F.coalesce("amount", F.lit(0)).alias("amount"), F.inline(F.array(
                F.struct(F.col("day"), F.lit(1).alias("n")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("n")))))
             .groupBy("status", "day").agg(F.sum("n").alias("n"), F.sum(F.col("amount") * F.col("n")).alias("amount")))
    days = moves.select("status").distinct().select(
        "status", F.explode(F.sequence(F.lit(first), F.lit(end - 1))).alias("day"), F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("amount"))
    so_far = Window.partitionBy("status").orderBy("day")
    return (moves.unionByName(days).groupBy("status", "day").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
            .select(F.date_from_unix_date("day").alias("day"), "status", F.sum("n").over(so_far).cast("bigint").alias("applications"),
                    F.sum("amount").over(so_far).cast("decimal(20,2)").alias("amount"))
            .where(F.col("applications") > 0))


def application_funnel(changes: DataFrame, approved: tuple[str, ...] = APPROVED_STATUSES) -> DataFrame:
    """Creation-month cohorts of applications first seen as INSERT, by stage reached."""
    slim = (changes.where(F.col("app_code").isNotNull())
            .select("app_code", "_order", "change_type",
                    image_value("CREATE_TIME").alias("_ct"),
                    image_value("first_submit").isNotNull().cast("int").alias("_sub"),
                    F.coalesce(image_value("STATUS").isin(*approved), F.lit(False)).cast("int").alias("_appr"),
                    image_value("LOAN_TIME").isNotNull().cast("int").alias("_paid")))
    per_app = (slim.groupBy("app_code")
               .agg(F.min_by(F.struct("change_type", F.col("_ct").alias("ct")), F.col("_order")).alias("_first"),
                    F.max_by(F.col("change_type"), F.col("_order")).alias("_last_type"),
                    F.max("_sub").alias("_sub"), F.max("_appr").alias("_appr"), F.max("_paid").alias("_paid")))
    cohort = (per_app.where(F.col("_first.change_type") == "INSERT")
              .withColumn("cohort_month", F.substring(F.col("_first.ct"), 1, 7)))
    return (cohort.groupBy("cohort_month")
            .agg(F.count(F.lit(1)).alias("created"),
                 F.sum("_sub").cast("bigint").alias("submitted"),
                 F.sum(F.coalesce(F.col("_appr"), F.lit(0))).cast("bigint").alias("approved"),
                 F.sum("_paid").cast("bigint").alias("paid_out"),
                 F.sum(F.col("_last_type").eqNullSafe("DELETE").cast("int")).cast("bigint").alias("deleted")))


def payout_corrections(changes: DataFrame) -> DataFrame:
    """Loans whose amount was corrected by an UPDATE after the payout change.

    One window tells which changes follow a payout, and one aggregate on the same partitioning does the rest.
    """
    old_has_amount = F.coalesce(F.map_contains_key(F.col("old_image"), F.lit("R_LOAN_AMOUNT")), F.lit(False))
    wide_new = image_value("R_LOAN_AMOUNT").try_cast("decimal(38,18)")
    wide_old = image_value("R_LOAN_AMOUNT", "old_image").try_cast("decimal(38,18)")
    c = (changes.where(F.col("app_code").isNotNull())
         .select("app_code", "_order",
                 text_to_decimal(image_value("R_LOAN_AMOUNT"), 10, 2).alias("_amount"),
                 image_value("LOAN_TIME").isNotNull().alias("_paid"),
                 ((F.col("change_type") == "UPDATE") & old_has_amount
                  & ~wide_old.eqNullSafe(wide_new)).alias("_fix")))
    before = Window.partitionBy("app_code").orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    return (c.withColumn("_fix", F.col("_fix") & F.max("_paid").over(before))
            .groupBy("app_code")
            .agg(F.min_by("_amount", F.when(F.col("_paid"), F.col("_order"))).alias("paid_amount"),
                 F.max_by("_amount", F.col("_order")).alias("final_amount"),
                 F.count_if("_fix").alias("corrections"))
            .where(F.col("corrections") > 0))


def deleted_applications(changes: DataFrame) -> DataFrame:
    slim = changes.select("app_code", "_order", "change_type", "es",
                          image_value("APP_NO").alias("_app_no"), image_value("STATUS").alias("_status"),
                          image_value("LOAN_TIME").alias("_loan_time"))
    latest = latest_by(slim, "app_code", ["change_type", "es", "_app_no", "_status", "_loan_time"])
    return (latest.where(F.col("change_type") == "DELETE")
            .select("app_code",
                    text_to_bigint(F.col("_app_no")).alias("app_no"),
                    epoch_millis_to_instant(F.col("es")).alias("deleted_at"),
                    F.col("_status").alias("last_status"),
                    F.col("_loan_time").isNotNull().alias("was_paid_out")))


def snapshot_mismatch(start: DataFrame, changes: DataFrame, key: str = "APP_NO") -> DataFrame:
    """Columns where the pre-image of an application's first UPDATE/DELETE disagrees with the table."""
    first = (changes.where(F.col("loan_no").isNotNull())
             .groupBy("loan_no")
             .agg(F.min_by(F.struct("change_type", "row_image", "old_image"), F.col("_order")).alias("_f"))
             .where(F.col("_f.change_type").isin("UPDATE", "DELETE"))
             .select(F.col("loan_no").alias("_k"),
                     F.transform_values(F.col("_f.row_image"), lambda k, v: F.when(
                         F.coalesce(F.map_contains_key(F.col("_f.old_image"), k), F.lit(False)),
                         F.try_element_at(F.col("_f.old_image"), k)).otherwise(v)).alias("_pre")))
    joined = start.join(first, start[key] == first["_k"])
    checks = []
    for f in start.schema.fields:
        pre_text = F.try_element_at(F.col("_pre"), F.lit(f.name))
        typed = text_to_type(pre_text, f.dataType)
        checks.append(F.struct(
            F.lit(f.name).alias("column_name"),
            F.map_contains_key(F.col("_pre"), F.lit(f.name)).alias("present"),
            (~F.col(f.name).eqNullSafe(typed)).alias("differs"),
            value_to_text(F.col(f.name), f.dataType).alias("table_value"),
            value_to_text(typed, f.dataType).alias("change_value")))
    return (joined.select(F.col("_k").alias("app_no"), F.explode(F.array(*checks)).alias("_c"))
            .where(F.col("_c.present") & F.col("_c.differs"))
            .select("app_no", "_c.column_name", "_c.table_value", "_c.change_value"))


def lost_changes(start: DataFrame, changes: DataFrame, ignored: tuple[str, ...] = ("risk_grade",)) -> DataFrame:
    """Changes that don't start from the row that the application's previous change left, so that others must be missing.

    ``reason`` is 'row missing' (changed or deleted, but not there), 'row exists' (inserted, but there already) or 'values', with
    the columns whose previous values differ. Columns that either change lacks, and those ``ignored``, don't count. ``lost_after``
    and ``lost_before`` are the times of the two changes.
    """
    known = start.select(F.col("APP_NO").cast("bigint").alias("loan_no"), F.lit(True).alias("_known"))
    before = F.lag(F.struct("change_type", "row_image", "es")).over(Window.partitionBy("loan_no").orderBy("_order"))
    kept = (changes.where(F.col("loan_no").isNotNull() & F.col("change_type").isin("INSERT", "UPDATE", "DELETE"))
            .select("topic", "part_id", "msg_offset", "row_index", "loan_no", "change_type", "row_image", "old_image", "es", "_order")
            .withColumn("_last", before).join(known, "loan_no", "left"))
    new, old, last = F.col("row_image"), F.col("old_image"), F.col("_last.row_image")
    put_back = lambda k: F.when(F.coalesce(F.map_contains_key(old, k), F.lit(False)), F.try_element_at(old, k)).otherwise(F.try_element_at(new, k))
    columns = F.array_union(F.map_keys(new), F.coalesce(F.map_keys(old), F.array().cast("array<string>")))
    differing = F.array_sort(F.filter(F.array_intersect(F.map_keys(last), columns), lambda k: ~k.isin(*ignored)
                                      & ~F.try_element_at(last, k).eqNullSafe(put_back(k))))
    inserted, first, gone = F.col("change_type") == "INSERT", F.col("_last").isNull(), F.col("_last.change_type") == "DELETE"
    reason = (F.when(first, F.when(~inserted & F.col("_known").isNull(), "row missing"))
              .when(gone, F.when(~inserted, "row missing"))
              .when(inserted, "row exists")
              .when(F.size("_differing") > 0, "values"))
    none = F.array().cast("array<string>")
    return (kept.withColumn("_differing", F.when(~inserted & ~first & ~gone, differing).otherwise(none)).withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select("topic", "part_id", "msg_offset", "row_index", F.col("loan_no").alias("app_no"), "reason", F.col("_differing").alias("column_names"),
                    epoch_millis_to_instant(F.col("_last.es")).alias("lost_after"), epoch_millis_to_instant(F.col("es")).alias("lost_before")))


def open_handover(applications: DataFrame, staff: DataFrame, closure: DataFrame, open_statuses: tuple[str, ...] = OPEN_STATUSES) -> DataFrame:
    """Open applications whose representative is not on the job, each with the nearest manager above who is.

    ``rep_state`` tells whether the representative has 'left', is 'unknown' among the staff, or 'none' is named.
    ``closure`` holds each staff member's managers and their distance. Only one row per representative meets it.
    """
    members = staff.select(F.col("id").cast("bigint").alias("rep_id"), F.coalesce(F.col("on_job") == "1", F.lit(False)).alias("_works"))
    working = members.where("_works").select(F.col("rep_id").alias("ancestor_id"))
    nearest = (closure.join(members.where(~F.col("_works")).select(F.col("rep_id").alias("id")), "id", "left_semi")
               .join(working, "ancestor_id", "left_semi")
               .groupBy(F.col("id").alias("rep_id")).agg(F.min(F.struct("distance", "ancestor_id")).alias("_next")))
    owners = members.join(nearest, "rep_id", "left")
    state = F.when(F.col("rep_id").isNull(), "none").when(F.col("_works").isNull(), "unknown").otherwise("left")
    return (applications.where(F.col("STATUS").isin(*open_statuses))
            .select("APP_NO", "APP_CODE", text_to_bigint(F.col("BELONG_SALE")).alias("rep_id"))
            .join(owners, "rep_id", "left").where(~F.coalesce("_works", F.lit(False)))
            .select("APP_NO", "APP_CODE", "rep_id", state.alias("rep_state"), F.col("_next.ancestor_id").alias("new_owner_id"), "_next.distance"))
