"""Daily payout totals maintained from the change stream, with retractions.

Per application (keyed by exact APP_CODE) the state holds the order key of its latest
applied change and what that change contributes (day, amount in cents, or nothing).
A newer change retracts the old contribution and adds the new one; an older change
arriving late is ignored. The per-batch deltas fold into a small per-day totals table
written as one snapshot per micro-batch, so a replayed batch recomputes the same
snapshot from the previous one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from kestrel.functions.convert import text_to_decimal
from kestrel.functions.times import parse_wall_clock
from kestrel.operators import cdc
from kestrel.operators.loans import LOAN_TABLE

_ORDER = ["es", "part_id", "msg_offset", "row_index"]
STATE_SCHEMA = ("es LONG, part_id INT, msg_offset LONG, row_index INT, "
                "paid BOOLEAN, day INT, cents LONG")
DELTA_SCHEMA = "day INT, d_count LONG, d_cents LONG"
_NO_ES = -(1 << 62)


def payout_inputs(decoded: DataFrame, table: str = LOAN_TABLE) -> DataFrame:
    """Per change row: order key, whether it pays out, the day and the amount in cents."""
    images = cdc.row_images(decoded).where(F.col("table_name") == table)
    amount = text_to_decimal(cdc.image_value("R_LOAN_AMOUNT"), 10, 2)
    day = F.unix_date(F.to_date(parse_wall_clock(cdc.image_value("LOAN_TIME"))))
    return (images.select(cdc.image_value("APP_CODE").alias("app_code"),
                          F.coalesce(F.col("es"), F.lit(_NO_ES)).alias("es"),
                          "part_id", "msg_offset", "row_index",
                          (~F.col("change_type").eqNullSafe("DELETE") & day.isNotNull()).alias("paid"),
                          day.alias("day"),
                          F.coalesce((amount * 100).cast("long"), F.lit(0)).alias("cents"))
            .where(F.col("app_code").isNotNull()))


def _state_update():
    """The per-application update, built as a closure so workers receive it by value."""
    order_cols = list(_ORDER)

    def apply(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(pdfs), ignore_index=True)
        latest = rows.sort_values(order_cols).iloc[-1]
        new_order = tuple(int(latest[c]) for c in order_cols)
        out_day, out_n, out_c = [], [], []
        if state.exists:
            old = state.get
            old_order = tuple(int(v) for v in old[:4])
            if old_order >= new_order:
                return
            if old[4]:
                out_day.append(int(old[5]))
                out_n.append(-1)
                out_c.append(-int(old[6]))
        paid = bool(latest["paid"])
        if paid:
            out_day.append(int(latest["day"]))
            out_n.append(1)
            out_c.append(int(latest["cents"]))
        state.update((*new_order, paid, int(latest["day"]) if paid else None,
                      int(latest["cents"]) if paid else 0))
        if out_day:
            yield pd.DataFrame({"day": out_day, "d_count": out_n, "d_cents": out_c})
    return apply


def payout_deltas(inputs: DataFrame) -> DataFrame:
    """Retract/add deltas per day, keyed by application state (RocksDB-friendly, no timeout)."""
    return inputs.groupBy("app_code").applyInPandasWithState(
        _state_update(), DELTA_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def _subdirs(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def latest_snapshot(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    epochs = sorted(int(n.split("=", 1)[1]) for n in _subdirs(spark, path) if n.startswith("epoch="))
    if before is not None:
        epochs = [e for e in epochs if e < before]
    if not epochs:
        return None
    return spark.read.parquet(f"{path}/epoch={epochs[-1]}")


def totals_batch(totals_path: str):
    """foreachBatch function: fold this batch's deltas into a new day-totals snapshot."""
    def process(deltas: DataFrame, epoch_id: int) -> None:
        spark = deltas.sparkSession
        change = deltas.groupBy("day").agg(F.sum("d_count").alias("n"), F.sum("d_cents").alias("c"))
        prev = latest_snapshot(spark, totals_path, before=epoch_id)
        if prev is not None:
            change = (prev.select("day", "n", "c").unionByName(change)
                      .groupBy("day").agg(F.sum("n").alias("n"), F.sum("c").alias("c")))
        (change.where(F.col("n") != 0).coalesce(1)
         .write.mode("overwrite").parquet(f"{totals_path}/epoch={epoch_id}"))
    return process


def read_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """The current day totals: (loan_date, loan_count, loan_amount DECIMAL(20,2))."""
    snap = latest_snapshot(spark, totals_path)
    if snap is None:
        return spark.createDataFrame([], "loan_date DATE, loan_count BIGINT, loan_amount DECIMAL(20,2)")
    return snap.select(F.date_from_unix_date("day").alias("loan_date"),
                       F.col("n").cast("bigint").alias("loan_count"),
                       (F.col("c").cast("decimal(22,0)") / 100).cast("decimal(20,2)").alias("loan_amount"))
