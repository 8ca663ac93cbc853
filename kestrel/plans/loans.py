"""Loan application jobs: current state, history, payouts and audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from kestrel.functions.convert import strip_ws, text_to_bigint
from kestrel.functions.times import instant_micros
from kestrel.operators import hierarchy as hier
from kestrel.operators import loans
from kestrel.operators.messages import top_k_per_group
from kestrel.plans.cdc import cdc_change_rows, deduplicated_images, images
from kestrel.session import work_path
from kestrel.sources.tables import read_table

DEFAULT_AS_OF = dt.datetime(2026, 2, 15, tzinfo=dt.timezone(dt.timedelta(hours=8)))


def changes(spark, data_dir, dedup=False):
    src = deduplicated_images(spark, data_dir) if dedup else images(spark, data_dir)
    return loans.loan_changes(src)


def start_table(spark, data_dir):
    return read_table(spark, data_dir, "loan_applications")


def loan_payout_totals(spark, data_dir, changes_path=None):
    """Daily payouts over the stored change table; without a path to one, the changes are captured into one first."""
    if changes_path is None:
        changes_path = work_path(spark, "loan_changes", unique=True)
        cdc_change_rows(spark, data_dir).write.parquet(changes_path)
    return loans.payout_totals(loans.changes_from_table(spark.read.parquet(changes_path)))


def loan_current_state(spark, data_dir):
    return loans.current_state(start_table(spark, data_dir), changes(spark, data_dir))


def loan_state_as_of(spark, data_dir, as_of=DEFAULT_AS_OF):
    as_of_ms = instant_micros(as_of) // 1000
    state = loans.current_state(start_table(spark, data_dir), changes(spark, data_dir), as_of_ms)
    return state.select("APP_NO", "APP_CODE", "STATUS", "R_LOAN_AMOUNT", "LOAN_TIME", "UPDATE_TIME")


def loan_version_history(spark, data_dir):
    return loans.version_history(start_table(spark, data_dir), changes(spark, data_dir, dedup=True))


def loan_status_transitions(spark, data_dir):
    return loans.status_transitions(changes(spark, data_dir, dedup=True))


def loan_status_durations(spark, data_dir):
    return loans.status_durations(changes(spark, data_dir, dedup=True))


def loan_status_daily(spark, data_dir, first_day=dt.date(2026, 1, 1), last_day=dt.date(2026, 3, 31)):
    return loans.status_daily(start_table(spark, data_dir), changes(spark, data_dir), first_day, last_day)


def loan_application_funnel(spark, data_dir):
    return loans.application_funnel(changes(spark, data_dir))


def loan_payout_corrections(spark, data_dir):
    return loans.payout_corrections(changes(spark, data_dir, dedup=True))


def deleted_applications(spark, data_dir):
    return loans.deleted_applications(changes(spark, data_dir))


def snapshot_change_mismatch(spark, data_dir):
    return loans.snapshot_mismatch(start_table(spark, data_dir), changes(spark, data_dir))


def paid_out(spark, data_dir):
    return loan_current_state(spark, data_dir).where(F.col("LOAN_TIME").isNotNull())


def loan_payout_by_manager(spark, data_dir, depth=5):
    """Paid-out loans rolled up to each of ``depth`` manager levels above the representative."""
    names = [f"_l{i}" for i in range(1, depth + 1)]
    # One row per representative climbs, so the few managers at the top don't draw every loan.
    p = (paid_out(spark, data_dir).groupBy(text_to_bigint(F.col("BELONG_SALE")).alias("_rep"))
         .agg(F.count("*").alias("loans"), F.sum("R_LOAN_AMOUNT").alias("amount")))
    chained = hier.climb(p, "_rep", read_table(spark, data_dir, "sale_staff"), names)
    stacked = chained.select("loans", "amount", F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("level"), F.col(n).alias("manager_id")) for i, n in enumerate(names)])))
    return (stacked.groupBy("level", "manager_id")
            .agg(F.sum("loans").alias("loans"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(20,2)").alias("amount"))
            .select(F.col("level").cast("int"), "manager_id", "loans", "amount"))


def rep_payout_top10(spark, data_dir, k=10):
    p = (paid_out(spark, data_dir)
         .select(F.date_format("LOAN_TIME", "yyyy-MM").alias("month"),
                 strip_ws(F.col("BELONG_SALE")).alias("rep"), "R_LOAN_AMOUNT")
         .where(F.col("rep").isNotNull() & (F.col("rep") != "")))
    per_rep = (p.groupBy("month", "rep")
               .agg(F.coalesce(F.sum("R_LOAN_AMOUNT"), F.lit(0)).cast("decimal(20,2)").alias("amount"),
                    F.count(F.lit(1)).alias("loans")))
    return top_k_per_group(per_rep, "month", "rep", "amount", k).select("month", "rank", "rep", "amount", "loans")


def cdc_lost_changes(spark, data_dir, ignored=("risk_grade",)):
    return loans.lost_changes(start_table(spark, data_dir), changes(spark, data_dir, dedup=True), ignored)


def open_loan_handover(spark, data_dir, open_statuses=loans.OPEN_STATUSES):
    """Open loans of representatives who left, with the nearest manager who can take them over."""
    staff = read_table(spark, data_dir, "sale_staff")
    return loans.open_handover(loan_current_state(spark, data_dir), staff, hier.walk_managers(staff)[0], open_statuses)
