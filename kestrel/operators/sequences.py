"""Order-dependent operators (running maxima, sessions) that stay balanced under skew.

A window over a whole topic partition, or over every message of one hot key, would put
that entire sequence into a single task. Both operators here cut the sequence into
fixed chunks (of offsets or of time), solve each chunk in its own task, and stitch the
chunks together with a small per-chunk summary whose size depends on the span of the
data, not its volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.times import parse_duration_micros
from kestrel.operators.cdc import distinct_messages
from kestrel.session import checkpoint_root


def late_messages(messages: DataFrame, threshold: str = "5 minutes",
                  chunk_offsets: int = 1_000_000) -> DataFrame:
    """Messages whose msg_time lags the latest earlier msg_time of their partition by > threshold.

    prior_max = max msg_time over lower offsets of the same (topic, part_id), computed as
    max(prefix maximum inside the offset chunk, maximum of all earlier chunks).
    """
    limit = parse_duration_micros(threshold)
    part = ["topic", "part_id"]
    m = (distinct_messages(messages, ["msg_time"])
         .select(*part, "msg_offset", "msg_time",
                 F.unix_micros("msg_time").alias("_t"),
                 F.floor(F.col("msg_offset") / F.lit(chunk_offsets)).alias("_chunk")))
    inside = (Window.partitionBy(*part, "_chunk").orderBy("msg_offset")
              .rowsBetween(Window.unboundedPreceding, -1))
    m = m.withColumn("_prior_in", F.max("_t").over(inside))
    before = Window.partitionBy(*part).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (m.groupBy(*part, "_chunk").agg(F.max("_t").alias("_cmax"))
              .withColumn("_prior_chunks", F.max("_cmax").over(before))
              .drop("_cmax"))
    prior = F.greatest(F.col("_prior_in"), F.col("_prior_chunks"))
    return (m.join(chunks, [*part, "_chunk"])
            .withColumn("_lag", prior - F.col("_t"))
            .where(F.floor(F.col("_lag") / 1000) * 1000 > F.lit(limit))
            .select(*part, "msg_offset", "msg_time",
                    F.floor(F.col("_lag") / 1000).cast("bigint").alias("lateness_ms")))


def message_sessions(messages: DataFrame, gap: str = "30 minutes",
                     chunk: str = "1 hour") -> DataFrame:
    """Activity sessions per (topic, msg_key): a gap longer than ``gap`` starts a new one.

    1. Inside each (key, time chunk) task, mark breaks with ``lag`` and number the
       fragments between breaks.
    2. Summarise each chunk (first/last time, last fragment). A window over these chunk
       rows -- at most span/chunk per key -- decides whether a chunk's first fragment starts
       a session or continues the one left open by an earlier chunk.
    3. Fragments are grouped by their owning session.

    The fragments are checkpointed (reliable storage), so this function runs one job when called.
    """
    g = parse_duration_micros(gap)
    c = parse_duration_micros(chunk)
    key = ["topic", "msg_key"]
    m = (distinct_messages(messages, ["msg_key", "msg_time"]).where(F.col("msg_key").isNotNull())
         .select(*key, F.unix_micros("msg_time").alias("_t"))
         .withColumn("_chunk", F.floor(F.col("_t") / F.lit(c))))
    w = Window.partitionBy(*key, "_chunk").orderBy("_t")
    prev = F.lag("_t").over(w)
    brk = F.when(prev.isNotNull() & ((F.col("_t") - prev) > F.lit(g)), 1).otherwise(0)
    m = (m.withColumn("_brk", brk)
         .withColumn("_local", F.sum("_brk").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    frags = (m.groupBy(*key, "_chunk", "_local")
             .agg(F.min("_t").alias("_fmin"), F.max("_t").alias("_fmax"), F.count(F.lit(1)).alias("_n")))
    # Fragments (about one per session or chunk) feed both sides of the stitch below;
    # writing them once to the checkpoint folder keeps the per-message window from running twice.
    checkpoint_root(frags.sparkSession)
    frags = frags.checkpoint(eager=True)
    chunks = (frags.groupBy(*key, "_chunk")
              .agg(F.min("_fmin").alias("_cmin"), F.max("_fmax").alias("_cmax"),
                   F.max("_local").alias("_last")))
    by_chunk = Window.partitionBy(*key).orderBy("_chunk")
    prev_max = F.lag("_cmax").over(by_chunk)
    chunks = chunks.withColumn(
        "_start0", prev_max.isNull() | ((F.col("_cmin") - prev_max) > F.lit(g)))
    open_at_end = F.when(F.col("_start0") | (F.col("_last") > 0),
                         F.struct(F.col("_chunk").alias("c"), F.col("_last").alias("l")))
    carried = F.last(open_at_end, ignorenulls=True).over(
        by_chunk.rowsBetween(Window.unboundedPreceding, -1))
    chunks = chunks.select(*key, "_chunk", F.when(
        F.col("_start0"), F.struct(F.col("_chunk").alias("c"), F.lit(0).cast("bigint").alias("l")))
        .otherwise(carried).alias("_owner0"))
    owner = F.when(F.col("_local") > 0,
                   F.struct(F.col("_chunk").alias("c"), F.col("_local").alias("l"))
                   ).otherwise(F.col("_owner0"))
    return (frags.join(chunks, [*key, "_chunk"])
            .withColumn("_sid", owner)
            .groupBy(*key, "_sid")
            .agg(F.timestamp_micros(F.min("_fmin")).alias("session_start"),
                 F.timestamp_micros(F.max("_fmax")).alias("session_end"),
                 F.sum("_n").cast("bigint").alias("messages"))
            .drop("_sid"))


def lateness_allowance(messages: DataFrame, arrivals: DataFrame, allowances: list[int], window: str = "10 minutes",
                       chunk: str = "1 day") -> DataFrame:
    """Messages that window counts would miss under each allowance (in minutes), by when messages arrived.

    A message is missed if, before it came, its topic had brought one whose time is later than the end of the message's
    window by the allowance or more. ``needed_ms`` is the least allowance that misses none, from which on counts are complete.

    Messages are first counted by arrival and window. The newest time seen before each arrival is a running maximum within
    time chunks, joined to the maximum of all earlier chunks, so no task follows a whole topic.
    """
    width, c = parse_duration_micros(window), parse_duration_micros(chunk)
    received = arrivals.groupBy("topic", "part_id", "msg_offset").agg(F.min(F.unix_micros("received_at")).alias("_at"))
    micros = F.unix_micros("msg_time")
    end = micros - F.pmod(micros, F.lit(width)) + width
    counted = (distinct_messages(messages, ["msg_time"]).join(received.withColumn("part_id", F.col("part_id").cast("int")), ["topic", "part_id", "msg_offset"])
               .groupBy("topic", "_at", end.alias("_end")).agg(F.count("*").alias("_n"), F.max(micros).alias("_t")))
    checkpoint_root(counted.sparkSession)
    counted = counted.checkpoint()  # both the arrivals below and the counts come from it
    at = (counted.groupBy("topic", "_at").agg(F.max("_t").alias("_t")).withColumn("_chunk", F.floor(F.col("_at") / c)))
    earlier = lambda keys, order: Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    chunks = (at.groupBy("topic", "_chunk").agg(F.max("_t").alias("_t"))
              .select("topic", "_chunk", F.max("_t").over(earlier(["topic"], "_chunk")).alias("_before")))
    newest = (at.withColumn("_inside", F.max("_t").over(earlier(["topic", "_chunk"], "_at"))).join(chunks, ["topic", "_chunk"])
              .select("topic", "_at", F.greatest("_inside", "_before").alias("_newest")))
    late = F.col("_newest") - F.col("_end")
    missed = [F.coalesce(F.sum(F.when(late >= minutes * 60_000_000, F.col("_n"))), F.lit(0)) for minutes in allowances]
    rows = F.array(*(F.struct(F.lit(minutes).alias("allowance_minutes"), n.alias("missed")) for minutes, n in zip(allowances, missed)))
    return (counted.join(newest, ["topic", "_at"]).groupBy("topic")
            .agg(F.sum("_n").alias("messages"), F.max(late).alias("_most"), rows.alias("_rows"))
            .select("topic", "messages", ((F.col("_most") - F.pmod("_most", F.lit(1000))) / 1000).cast("bigint").alias("needed_ms"), F.inline("_rows"))
            .select("topic", "allowance_minutes", "messages", "missed", "needed_ms"))


def event_funnel(messages: DataFrame, steps: list[str], span: str = "7 days") -> DataFrame:
    """Users who came from the first of ``steps`` to each later one within ``span``, and the median time of their quickest runs.

    A message's event is its value up to the first space, A-Z in any case; each step must be strictly later than the one before it.
    Messages without a key or value take no part. Every step has a row, also one that nobody reached.

    A user's messages are cut into slices of ``span``. A run that begins in one slice ends in it or the next, so each pair of
    neighbouring slices is searched in its own task, and no task follows a user's whole history. Along a pair, one sort serves all
    steps: the latest start of a run to step k is a running maximum over those to step k - 1.
    """
    width = parse_duration_micros(span)
    names = [step.translate({c: c + 32 for c in range(65, 91)}) for step in steps]
    event = F.translate(F.substring_index("msg_value", " ", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    m = (messages.where(F.col("msg_key").isNotNull())
         .select("msg_key", event.alias("_event"), F.unix_micros("msg_time").alias("_t")).where(F.col("_event").isin(names)).distinct())
    slice_no = F.floor(F.col("_t") / F.lit(width))
    runs = m.select("*", F.explode(F.array(slice_no - 1, slice_no)).alias("_slice"))
    earlier = Window.partitionBy("msg_key", "_slice").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    for k, name in enumerate(names, 1):
        start = F.col("_t") if k == 1 else F.max(f"_start{k - 1}").over(earlier)
        runs = runs.withColumn(f"_start{k}", F.when(F.col("_event") == name, start))
    reached = F.array(*(F.struct(F.lit(k).alias("step_no"), (F.col("_t") - F.col(f"_start{k}")).alias("_took")) for k in range(1, len(names) + 1)))
    quickest = (runs.select("msg_key", F.inline(reached)).where(F.col("_took") <= width)
                .groupBy("msg_key", "step_no").agg(F.floor(F.min("_took") / 1000).alias("_ms")))
    # The median from counts: first the minute that holds its rank, then the millisecond. Both are as many as the span has at most.
    checkpoint_root(messages.sparkSession)
    counts = quickest.groupBy("step_no", F.floor(F.col("_ms") / 60_000).alias("_minute"), "_ms").agg(F.count("*").alias("_n")).checkpoint()
    up_to = lambda order: F.sum("_n").over(Window.partitionBy("step_no").orderBy(order))
    minutes = (counts.groupBy("step_no", "_minute").agg(F.sum("_n").alias("_n"))
               .select("step_no", "_minute", (up_to("_minute") - F.col("_n")).alias("_below"), up_to("_minute").alias("_upto"),
                       F.sum("_n").over(Window.partitionBy("step_no")).alias("users")))
    rank = F.ceil(F.col("users") / 2)
    middle = minutes.where((F.col("_below") < rank) & (F.col("_upto") >= rank))
    median = (counts.join(middle, ["step_no", "_minute"]).withColumn("_upto", F.col("_below") + up_to("_ms")).where(F.col("_upto") >= rank)
              .groupBy("step_no", "users").agg(F.min("_ms").alias("median_ms")))
    every = messages.sparkSession.range(1).select(F.posexplode(F.array(*map(F.lit, steps))).alias("_k", "event")).select(
        (F.col("_k") + 1).alias("step_no"), "event")
    return (every.join(median, "step_no", "left")
            .select("step_no", "event", F.coalesce("users", F.lit(0)).cast("bigint").alias("users"), F.col("median_ms").cast("bigint")))
