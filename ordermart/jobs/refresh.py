"""Idempotent daily refresh and backfill of the warehouse, with resume.

``refresh`` rebuilds, for a validated day range, the daily facts and
snapshots of those days, then first purchases, the wide table and the merchant
report from the first rebuilt day through the last loaded day (they depend on
earlier days), and finally republishes the overview views. Each table is one
Spark plan over the whole range, written to new folders, so a
backfill is not a loop over days and a rerun changes nothing.

Until its last table is built, a run's tables are seen by that run alone. Then all days of all
tables switch together (``Warehouse.release``), so a ``snapshot`` shows all of a run or
nothing of it, and ``undo_refresh`` can take it back as a whole.

Progress is recorded per run, step and day (``progress``); ``resume_refresh``
continues the latest run if that has stopped part-way, from its first unfinished step. Runs that
overlap work on folders of their own, and a run still at work is never continued by another.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.functions.dates import day_range, validate_day, yesterday
from ordermart.jobs.build import order_detail_frame
from ordermart.jobs.progress import DONE, Run, RunLog
from ordermart.jobs.views import publish_overviews
from ordermart.plans import audits, facts, reports
from ordermart.plans.comparison import changed_rows
from ordermart.plans import dimensions as dims
from ordermart.plans.facts import Lookups
from ordermart.operators.joins import unseen_users
from ordermart.operators.projections import conform
from ordermart.sources import folders
from ordermart.sources.sinks import Snapshot, Warehouse
from ordermart.sources.tables import Sources, read_days

REFRESHED_TABLES = (
    "fact_orders",
    "fact_order_promotions",
    "merchant_snapshot",
    "user_snapshot",
    "first_purchases",
    "order_detail",
    "merchant_report",
)
# Where the merchant report's running counts stand after the last day of each run.
MERCHANT_TOTALS = "merchant_totals"


class RefreshRejected(ValueError):
    """Raised before any write when inputs would corrupt the warehouse."""


def run_log(wh: Warehouse) -> RunLog:
    return RunLog(wh.spark, f"{wh.root}/refresh_runs")


def check_inputs(src: Sources, start: str, end: str, allow_snapshot_conflicts: bool) -> None:
    """Reject repeated lookup keys, and conflicting snapshot rows unless allowed."""
    repeated = audits.lookup_key_check(src).limit(20).collect()
    if repeated:
        keys = ", ".join(f"{r['lookup_name']}={r['key_value']}" for r in repeated)
        raise RefreshRejected(f"lookup keys with several distinct rows: {keys}")
    if not allow_snapshot_conflicts:
        conflicts = audits.snapshot_key_conflicts(
            read_days(src.merchants, start, end), read_days(src.users, start, end)
        ).limit(20).collect()
        if conflicts:
            keys = ", ".join(f"{r['table_name']}:{r['id']}@{r['day_id']}" for r in conflicts)
            raise RefreshRejected(f"snapshot keys with disagreeing rows: {keys}")


def refresh(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse | None = None,
    start: str | None = None,
    end: str | None = None,
    allow_snapshot_conflicts: bool = False,
    run: Run | None = None,
    after_step: Callable[[str], None] | None = None,
    feeds: Sources | None = None,
    before_release: Callable[[Snapshot], None] | None = None,
) -> DataFrame:
    """Rebuild the warehouse for ``start``..``end`` (default: yesterday).

    Returns one row per rebuilt table and day with that day's row count after
    the run (0 for a day left empty). ``after_step`` is called with each
    finished step's name (progress reporting). ``run`` continues an earlier run of the
    same days. ``feeds`` replaces the tables of ``source`` as input. ``before_release`` may look at
    the finished tables, and take changes back, before readers see them.
    """
    start = validate_day(start) if start is not None else yesterday()
    end = validate_day(end) if end is not None else start
    if end < start:
        raise ValueError(f"end day {end} is before start day {start}")
    src = feeds or Sources(spark, source)
    wh = warehouse or Warehouse.for_source(spark, source)
    check_inputs(src, start, end, allow_snapshot_conflicts)
    run = run or run_log(wh).new_run(start, end)
    with run.attempt() as mine:
        if mine:
            tail = _rebuild(wh, src, source, run, after_step or (lambda step: None), before_release)
    if not mine:  # somebody else has just continued that run
        return refresh(spark, source, wh, start, end, allow_snapshot_conflicts, None, after_step, feeds, before_release)
    days = day_range(start, end)
    counts = [
        wh.day_counts(t, days if t in REFRESHED_TABLES[:4] else tail) for t in REFRESHED_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _rebuild(
    wh: Warehouse, src: Sources, source: str, run: Run, after_step: Callable[[str], None],
    before_release: Callable[[Snapshot], None] | None,
) -> list[str]:
    """Take all steps that ``run`` has not finished; returns the days of the tables that depend on earlier days."""
    start, end = run.first_day, run.last_day
    days, lk = day_range(start, end), Lookups.from_sources(src)
    stored_tables = (*REFRESHED_TABLES, MERCHANT_TOTALS)
    for table in stored_tables:
        wh.ensure_table(table, getattr(schemas, table.upper()))
    wh.finish_release()
    own = wh.snapshot(stored_tables)
    done = run.steps()
    for table, record in done.items():
        if record.get("places"):
            own.changes[table] = record["places"]

    def step(name: str, action: Callable[[], object], written: list[str] | None = None) -> None:
        if name not in done:
            action()
            run.record(name, written, places=own.changes.get(name, {}))
        after_step(name)

    step("fact_orders", lambda: own.overwrite_days(
        facts.fact_orders(read_days(src.orders, start, end), read_days(src.deliveries, start, end),
                          lk.city, lk.terminal, lk.delivery_type),
        "fact_orders", schemas.FACT_ORDERS, days, by_day=True), days)
    step("fact_order_promotions", lambda: own.overwrite_days(
        facts.fact_order_promotions(read_days(src.platform_promotions, start, end),
                                    read_days(src.merchant_promotions, start, end), lk.promotion, by_day=True),
        "fact_order_promotions", schemas.FACT_ORDER_PROMOTIONS, days, by_day=True), days)
    step("merchant_snapshot", lambda: own.overwrite_days(
        facts.merchant_snapshot(read_days(src.merchants, start, end), lk.city),
        "merchant_snapshot", schemas.MERCHANT_SNAPSHOT, days, by_day=True), days)
    step("user_snapshot", lambda: own.overwrite_days(
        facts.user_snapshot(read_days(src.users, start, end), by_day=True),
        "user_snapshot", schemas.USER_SNAPSHOT, days, by_day=True), days)

    # Every loaded day from the first rebuilt one on.
    tail = sorted({d for d in _stored_days(own, "fact_orders") if d >= start} | set(days))
    last = tail[-1]
    feed_days = {r[0] for r in read_days(src.orders, "00010101", last).select("day_id").distinct().collect()}

    def first_purchases_step() -> None:
        # Customers known before: from stored days, and from the feed for days never loaded.
        stored = _stored_days(own, "first_purchases")
        known = own.read("first_purchases", {d for d in stored if d < start}).select("user_id")
        if earlier := {d for d in feed_days if d < start} - stored:
            known = known.union(src.orders.where(F.col("day_id").isin(sorted(earlier))).select("user_id"))
        orders = read_days(src.orders, start, last)
        own.overwrite_days(facts.first_purchases(orders, known), "first_purchases",
                           schemas.FIRST_PURCHASES, tail)

    def order_detail_step() -> None:
        promos = own.read("fact_order_promotions", tail)
        detail = facts.order_detail(
            own.read("fact_orders", tail),
            own.read("merchant_snapshot", tail),
            own.read("user_snapshot", tail),
            facts.typed_order_subsidies(promos),
            own.read("first_purchases", tail),
            lk.customer_type,
        )
        own.overwrite_days(detail, "order_detail", schemas.ORDER_DETAIL, tail, by_day=True)

    def merchant_report_step() -> None:
        # Running counts also need the days never loaded; those come from the feed and are not stored.
        stored = _stored_days(own, "merchant_report")
        earlier = {d for d in feed_days if d < start} - stored
        between = {d for d in feed_days if d > start} - set(tail)
        since = None if earlier else _latest_totals(own, start)
        opening = own.read(MERCHANT_TOTALS, [since]) if since else None
        history = own.read("merchant_report", {d for d in stored if (since or "") < d < start})
        detail = own.read("order_detail", tail)
        if earlier:
            unloaded = order_detail_frame(wh.spark, source).where(F.col("day_id").isin(sorted(earlier)))
            history = history.unionByName(reports.merchant_report(unloaded))
        if between:
            unloaded = order_detail_frame(wh.spark, source).where(F.col("day_id").isin(sorted(between)))
            detail = detail.unionByName(unloaded)
        report = reports.merchant_report(detail, history, start, opening=opening)
        own.overwrite_days(report, "merchant_report", schemas.MERCHANT_REPORT, tail)
        # Totals of the rebuilt days are out of date; only the last day gets new ones.
        rows = history.unionByName(own.read("merchant_report", tail))
        totals = reports.merchant_totals(rows, last, opening)
        if earlier or between:
            totals = totals.limit(0)
        own.overwrite_days(totals, MERCHANT_TOTALS, schemas.MERCHANT_TOTALS, tail, by_day=True)

    step("first_purchases", first_purchases_step, tail)
    step("order_detail", order_detail_step, tail)
    step("merchant_report", merchant_report_step, tail)
    if before_release is not None and "release" not in done:
        before_release(own)
    step("release", lambda: wh.release(own.changes, run.run_id))
    step("calendar", lambda: wh.replace(dims.calendar_for(src.orders), "dim_calendar", schemas.DIM_CALENDAR))
    step("views", lambda: publish_overviews(wh))
    run.record(DONE)
    return tail


def undo_refresh(wh: Warehouse, run_id: str | None = None) -> DataFrame:
    """Take all refreshed tables back together to what they held before a refresh, by default the latest.

    Returns the rows of each table and day before and after, for days that hold any in either. The
    feeds are not read. Fails with nothing changed if the earlier rows are no longer kept.
    """
    def counts() -> DataFrame:
        parts = [
            wh.snapshot([t]).read(t).groupBy("day_id").agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(t).alias("table_name"), "day_id", "n") for t in REFRESHED_TABLES
        ]
        return reduce(DataFrame.unionByName, parts)

    wrong = counts()  # planned here: its folders are fixed and stay on storage
    wh.undo_release(run_id)
    after = counts().withColumnRenamed("n", "row_count")
    both = wrong.withColumnRenamed("n", "wrong_row_count").join(after, ["table_name", "day_id"], "full")
    return both.select("table_name", "day_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("wrong_row_count", "row_count")])


def repair_days(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse,
    start: str,
    end: str | None = None,
    allow_snapshot_conflicts: bool = False,
) -> DataFrame:
    """Load days that landed after later ones, and correct every stored day that depends on them.

    Days whose rows come out as they were keep their files. Returns, for each table and day that holds
    rows before or after, how many rows were kept, removed and added.
    """
    found: list[tuple[str, str, int, int, int]] = []

    def compare(own: Snapshot) -> None:
        before = Snapshot(own.spark, own.database, own.root, own.base)
        for table in REFRESHED_TABLES:
            rebuilt = {name.removeprefix("day_id=") for name in own.changes.get(table, {})}
            others = _stored_days(before, table) - rebuilt
            counts = before.read(table, others).groupBy("day_id").agg(F.count(F.lit(1)).alias("kept_rows"))
            untouched = counts.select("day_id", "kept_rows", F.lit(0).alias("removed_rows"), F.lit(0).alias("added_rows"))
            rows = changed_rows(before.read(table, rebuilt), own.read(table, rebuilt)).unionByName(untouched).collect()  # one a day
            found.extend((table, *row) for row in rows)
            changed = {f"day_id={r['day_id']}" for r in rows if r["removed_rows"] or r["added_rows"]}
            for name in set(own.changes.get(table, {})) & set(own.base[table]) - changed:
                del own.changes[table][name]

    refresh(spark, source, warehouse, start, end, allow_snapshot_conflicts, before_release=compare)
    return spark.createDataFrame(found, "table_name string, day_id string, kept_rows long, removed_rows long, added_rows long")


def _latest_totals(own: Snapshot, before: str) -> str | None:
    """The last day before ``before`` that has merchant totals; emptied days have a folder without files."""
    for name, place in sorted(own.places(MERCHANT_TOTALS).items(), reverse=True):
        day = name.removeprefix("day_id=")
        if day < before and any(n[0] not in "._" for n, _, _ in folders.children(own.spark, place)):
            return day
    return None


def _stored_days(wh: Warehouse, table: str) -> set[str]:
    """Days a table was written for, emptied ones included."""
    return {name.removeprefix("day_id=") for name in wh.partition_folders(table)}


def resume_refresh(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse | None = None,
    start: str | None = None,
    end: str | None = None,
    allow_snapshot_conflicts: bool = False,
) -> DataFrame:
    """Finish the latest run of this range if it has stopped part-way; else run it afresh."""
    start = validate_day(start) if start is not None else yesterday()
    end = validate_day(end) if end is not None else start
    wh = warehouse or Warehouse.for_source(spark, source)
    run = run_log(wh).open_run(start, end)
    return refresh(spark, source, wh, start, end, allow_snapshot_conflicts, run=run)


def feed_day_bounds(spark: SparkSession, source: str) -> tuple[str, str]:
    """First and last landing day of the order feed (one small aggregate)."""
    row = Sources(spark, source).orders.agg(F.min("day_id"), F.max("day_id")).collect()[0]
    return validate_day(row[0]), validate_day(row[1])


def backfill(spark: SparkSession, source: str) -> DataFrame:
    """Refresh every day the order feed covers.

    Same-day snapshot rows that disagree are allowed here: the wide table keeps
    one row per match, as its definition requires; ``snapshot_key_conflicts``
    reports them.
    """
    start, end = feed_day_bounds(spark, source)
    return refresh(spark, source, start=start, end=end, allow_snapshot_conflicts=True)


def resume_backfill(spark: SparkSession, source: str) -> DataFrame:
    """Finish a stopped backfill of every day the order feed covers."""
    start, end = feed_day_bounds(spark, source)
    return resume_refresh(spark, source, start=start, end=end, allow_snapshot_conflicts=True)


# ---------------------------------------------------------------- incremental
def incremental_first_purchases(
    spark: SparkSession, source: str, warehouse: Warehouse | None = None, table: str = "first_purchases_daily"
) -> DataFrame:
    """Maintain first purchases one landing day at a time.

    Each step reads only that day's orders and the stored table's earlier
    days, adds the day's earliest order of every user not seen before, and
    replaces that day, so rerunning a step changes nothing.
    """
    wh = warehouse or Warehouse.for_source(spark, source)
    src = Sources(spark, source)
    start, end = feed_day_bounds(spark, source)
    wh.ensure_table(table, schemas.FIRST_PURCHASES, comment="first purchases, maintained daily")
    for day in day_range(start, end):
        first_today = facts.first_order_per_user_day(read_days(src.orders, day))
        history = wh.read(table).where(F.col("day_id") < day)
        new = conform(unseen_users(first_today, history), schemas.FIRST_PURCHASES)
        wh.overwrite_days(new, table, schemas.FIRST_PURCHASES, [day])
    return wh.read(table, day_range(start, end))


def incremental_merchant_report(
    spark: SparkSession, source: str, warehouse: Warehouse | None = None, table: str = "merchant_report_daily"
) -> DataFrame:
    """Extend the merchant report one day at a time.

    Each step reads that day's wide-table rows and each merchant's totals of the
    day before, never older report rows, and stores the new totals beside the report.
    """
    wh = warehouse or Warehouse.for_source(spark, source)
    start, end = feed_day_bounds(spark, source)
    wh.overwrite_days(order_detail_frame(spark, source, whole=True), "order_detail", schemas.ORDER_DETAIL, by_day=True)
    wh.ensure_table(table, schemas.MERCHANT_REPORT, comment="merchant report, extended daily")
    opening = None
    for day in day_range(start, end):
        report = reports.merchant_report(wh.read("order_detail", [day]), None, day, opening=opening)
        # One day lies in few partitions already, spread by merchant.
        wh.overwrite_days(report, table, schemas.MERCHANT_REPORT, [day], by_day=True)
        totals = reports.merchant_totals(wh.read(table, [day]), day, opening)
        wh.overwrite_days(totals, f"{table}_totals", schemas.MERCHANT_TOTALS, [day], by_day=True)
        opening = wh.read(f"{table}_totals", [day])
    return wh.read(table, day_range(start, end))
