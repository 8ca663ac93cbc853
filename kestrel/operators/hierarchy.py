"""Sales staff hierarchy: titles, managers, fixed-depth chains and the full closure.

Staff rows are (id, top_id, position); titles are (id, name). Manager pointers may be
NULL, dangling, sentinel values (-1, 0), skip a tier or form cycles. All lookups are left
equi-joins, so missing rows give NULL instead of dropping the employee.

Joins on ``top_id`` are skewed by nature -- every representative's chain ends at the same
few upper managers -- so they rely on adaptive execution: a small staff side is broadcast
at run time, a large one is split by the skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SERVICE_REP_TITLE = "服务代表"  # "service representative": the title text reps' titles contain
CHAIN_LEVELS = ["supervisor_id", "city_manager_id", "area_manager_id", "region_manager_id",
                "director_id"]
EXPECTED_TIER_POSITIONS = ["5", "4", "3", "2", "1"]  # supervisor .. sales director title ids
TITLE_TABLE_MAX_ROWS = 100_000


def typed_staff(staff: DataFrame) -> DataFrame:
    """Typed projection: id BIGINT, top_id nullable BIGINT, position STRING."""
    return staff.select(F.col("id").cast("bigint").alias("id"),
                        F.col("top_id").cast("bigint").alias("top_id"),
                        F.col("position").cast("string").alias("position"))


def small_side(df: DataFrame, max_rows: int = TITLE_TABLE_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` when it has at most ``max_rows`` rows; otherwise leave it to the planner."""
    fits = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if fits else df


def with_title(staff: DataFrame, positions: DataFrame, position_col: str = "position",
               out: str = "name") -> DataFrame:
    """Attach the title name whose id equals ``position_col`` exactly (NULL when none)."""
    titles = small_side(positions.select(F.col("id").alias("_pid"), F.col("name").alias(out)))
    return (staff.join(titles, F.col(position_col) == F.col("_pid"), "left").drop("_pid"))


def staff_position_join(staff: DataFrame, positions: DataFrame) -> DataFrame:
    return with_title(typed_staff(staff), positions).select("id", "position", "name")


def staff_manager_join(staff: DataFrame) -> DataFrame:
    s = typed_staff(staff)
    m = s.select(F.col("id").alias("manager_id"), F.col("top_id").alias("manager_top_id"))
    return (s.join(m, s.top_id == m.manager_id, "left")
            .select("id", "manager_id", "manager_top_id"))


def staff_manager_positions(staff: DataFrame, positions: DataFrame) -> DataFrame:
    """Employee title, manager id (NULL if dangling) and the manager's title."""
    s = with_title(typed_staff(staff), positions)
    m = with_title(typed_staff(staff).select(F.col("id").alias("_mid"), F.col("position").alias("_mpos")),
                   positions, "_mpos", "top_position_name")
    return (s.join(m, s.top_id == m._mid, "left")
            .select("id", "name", F.col("_mid").alias("top_id"), "top_position_name"))


def position_filter(staff: DataFrame, positions: DataFrame, text: str = SERVICE_REP_TITLE) -> DataFrame:
    """Staff whose non-NULL title contains ``text`` exactly (no case or width folding)."""
    titles = positions.where(F.col("name").isNotNull() & F.col("name").contains(text))
    return (with_title(typed_staff(staff), titles)
            .where(F.col("name").isNotNull())
            .select("id", "position", "name"))


def climb(df: DataFrame, start: str, staff: DataFrame, names: list[str]) -> DataFrame:
    """Follow manager pointers: ``names[i]`` is the top_id of the staff row named by the level before.

    ``start`` is the id whose own row supplies the first level. A missing row or NULL makes
    that level and every later one NULL. One left join per level.
    """
    links = typed_staff(staff).select(F.col("id").alias("_lid"), F.col("top_id").alias("_ltop"))
    prev = start
    for name in names:
        df = (df.join(links, F.col(prev) == F.col("_lid"), "left")
              .withColumnRenamed("_ltop", name).drop("_lid"))
        prev = name
    return df


def management_chain(staff: DataFrame, positions: DataFrame, depth: int = 5,
                     text: str = SERVICE_REP_TITLE) -> DataFrame:
    """For each representative: own top_id as stored, then ``depth - 1`` further hops."""
    names = (CHAIN_LEVELS + [f"level{i}_id" for i in range(len(CHAIN_LEVELS) + 1, depth + 1)])[:depth]
    reps = position_filter(staff, positions, text).select("id")
    base = reps.join(typed_staff(staff).select("id", F.col("top_id").alias(names[0])), "id")
    return climb(base, names[0], staff, names[1:]).select("id", *names)


def sales_hierarchy_report(staff: DataFrame, positions: DataFrame,
                           text: str = SERVICE_REP_TITLE) -> DataFrame:
    """Representatives with title, manager, manager's title and five levels of managers."""
    smp = staff_manager_positions(staff, positions)
    chain = management_chain(staff, positions, 5, text)
    return (smp.join(chain, "id")
            .select("id", "name", "top_id", "top_position_name", *CHAIN_LEVELS))


def tier_mismatch(staff: DataFrame, positions: DataFrame,
                  expected: list[str] = EXPECTED_TIER_POSITIONS,
                  text: str = SERVICE_REP_TITLE) -> DataFrame:
    """(rep, level) pairs whose level row is missing or holds an unexpected position."""
    chain = management_chain(staff, positions, len(expected), text)
    levels = chain.columns[1:]
    stacked = chain.select("id", F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("level"), F.lit(expected[i]).alias("expected_position"),
                 F.col(c).alias("found_id")) for i, c in enumerate(levels)])))
    rows = typed_staff(staff).select(F.col("id").alias("_sid"), F.col("position").alias("found_position"))
    return (stacked.join(rows, F.col("found_id") == F.col("_sid"), "left")
            .where(F.col("_sid").isNull() | ~F.col("found_position").eqNullSafe(F.col("expected_position")))
            .select("id", F.col("level").cast("int"), "expected_position", "found_id", "found_position"))


def orphaned_staff(staff: DataFrame) -> DataFrame:
    s = typed_staff(staff)
    ids = s.select(F.col("id").alias("_mid"))
    return (s.join(ids, s.top_id == ids._mid, "left")
            .where(F.col("_mid").isNull())
            .select("id", "top_id",
                    F.when(F.col("top_id").isNull(), "no_manager").otherwise("missing_manager")
                    .alias("reason")))


def direct_reports(staff: DataFrame, positions: DataFrame) -> DataFrame:
    r = with_title(typed_staff(staff), positions, out="report_title")
    managers = typed_staff(staff).select(F.col("id").alias("manager_id"))
    return (r.join(managers, r.top_id == managers.manager_id)
            .select("manager_id", F.col("id").alias("report_id"), "report_title"))


def manager_lookup(staff: DataFrame, applications: DataFrame) -> DataFrame:
    """Direct manager of every distinct representative id named on an application."""
    from kestrel.functions.convert import text_to_bigint
    wanted = (applications.select(text_to_bigint(F.col("BELONG_SALE")).alias("id"))
              .where(F.col("id").isNotNull()).distinct())
    return typed_staff(staff).join(wanted, "id", "left_semi").select("id", "top_id")


def _follow(first: DataFrame, then: DataFrame) -> DataFrame:
    """Pairs (id, ancestor_id, distance) that go on from the ancestors of ``first`` by ``then``."""
    then = then.select(F.col("id").alias("_at"), F.col("ancestor_id").alias("_to"), F.col("distance").alias("_more"))
    return (first.join(then, F.col("ancestor_id") == F.col("_at"))
            .select("id", F.col("_to").alias("ancestor_id"), (F.col("distance") + F.col("_more")).alias("distance")))


def _cycles(links: DataFrame) -> tuple[DataFrame, int]:
    """The rows on cycles, and how many they are.

    The managers reached after 1, 2, 4, 8 ... steps become fewer until only those on cycles are left.
    """
    jump, before = links, -1
    while True:
        reached = jump.select(F.col("ancestor_id").alias("id")).distinct()
        now = reached.count()
        if now in (0, before):
            return reached, now
        jump, before = _follow(jump, jump).checkpoint(), now


def walk_managers(staff: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every (id, ancestor_id, distance) along top_id, and the rows that lie on a cycle.

    Pairs up to some distance are joined to themselves, which doubles the distance, so rounds grow with the logarithm of the
    longest chain. Cycles are walked on their own, once around; a chain that leads into one is then followed by that walk.
    Rounds are checkpointed in the shared folder. Returns (closure[id, ancestor_id, distance], cycles[id, cycle_length, cycle_id]).
    """
    from kestrel.session import checkpoint_root
    checkpoint_root(staff.sparkSession)
    s = typed_staff(staff)
    links = (s.where(F.col("top_id").isNotNull()).select("id", "top_id").join(s.select(F.col("id").alias("top_id")), "top_id", "left_semi")
             .select("id", F.col("top_id").alias("ancestor_id"), F.lit(1).alias("distance")).checkpoint())
    looping, number = _cycles(links)
    around = jump = links.join(looping, "id", "left_semi") if number else links.limit(0)
    while number and around.where("id = ancestor_id").count() < number:
        around = (around.unionAll(_follow(jump, around)).groupBy("id", "ancestor_id").agg(F.min("distance").alias("distance")).checkpoint())
        jump = _follow(jump, jump).checkpoint()
    chains, step = links.join(looping, "id", "left_anti") if number else links, 1
    while True:
        further = _follow(chains.where(F.col("distance") == step), chains).checkpoint()
        if further.isEmpty():
            break
        chains, step = chains.unionAll(further), 2 * step
    others = around.where("id <> ancestor_id")
    closure = chains.unionAll(others).unionAll(_follow(chains, others)) if number else chains
    cycles = (around.groupBy("id").agg(F.max(F.when(F.col("id") == F.col("ancestor_id"), F.col("distance"))).alias("cycle_length"),
                                       F.min("ancestor_id").alias("cycle_id")))
    return closure.select("id", "ancestor_id", F.col("distance").cast("int")), cycles.select("id", F.col("cycle_length").cast("int"), "cycle_id")


def team_headcount(staff: DataFrame, closure: DataFrame) -> DataFrame:
    """Direct reports (other rows pointing at it) and all rows having it as an ancestor."""
    s = typed_staff(staff)
    direct = (s.where(F.col("top_id").isNotNull() & (F.col("top_id") != F.col("id")))
              .groupBy(F.col("top_id").alias("id")).agg(F.count(F.lit(1)).alias("direct_reports")))
    total = (closure.where(F.col("id") != F.col("ancestor_id"))
             .groupBy(F.col("ancestor_id").alias("id")).agg(F.count(F.lit(1)).alias("total_reports")))
    return (s.select("id").join(direct, "id", "left").join(total, "id", "left")
            .select("id", F.coalesce("direct_reports", F.lit(0)).cast("bigint").alias("direct_reports"),
                    F.coalesce("total_reports", F.lit(0)).cast("bigint").alias("total_reports")))
