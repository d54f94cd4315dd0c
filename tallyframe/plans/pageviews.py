"""Jobs over page-view events and the stored keyed page-view table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import audience, cells, pageviews, upsert
from tallyframe.sources import keyed, reports, tables
from tallyframe.sources.locations import run_path

KEY = "row_key"
CELLS = ["user_id", "page"]


def key_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event with its row key."""
    return pageviews.key_page_views(tables.view_events(spark, tables_dir))


def decode_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row with the time decoded from its key."""
    return pageviews.decode_page_views(tables.page_view_rows(spark, tables_dir))


def page_views_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored views per UTC hour of day."""
    return pageviews.page_views_by_hour(tables.page_view_rows(spark, tables_dir), tz="UTC")


def page_views_by_hour_shanghai(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored views per Asia/Shanghai local hour of day."""
    return pageviews.page_views_by_hour(tables.page_view_rows(spark, tables_dir), tz="Asia/Shanghai")


def page_views_by_hour_drop_bad_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored views per UTC hour, undecodable keys left out."""
    return pageviews.page_views_by_hour(tables.page_view_rows(spark, tables_dir), on_bad_key="drop")


def page_view_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored page-view table in keyed-store cell layout."""
    return cells.page_view_cells(tables.page_view_rows(spark, tables_dir))


def page_view_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows whose key cannot be decoded, with the reason, written to
    a quarantine location and read back from it."""
    path = run_path(spark, "page_view_key_quarantine")
    keyed.write_quarantine(pageviews.key_audit(tables.page_view_rows(spark, tables_dir)), path)
    return spark.read.parquet(path)


def events_to_hourly_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct keyed events per UTC hour of day."""
    return pageviews.hourly_views_from_events(tables.view_events(spark, tables_dir))


def approx_distinct_users_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct stored user ids per UTC hour of day."""
    return pageviews.distinct_users_by_hour(tables.page_view_rows(spark, tables_dir))


def write_hourly_report(rows: DataFrame, path: str, tz: str = "UTC") -> None:
    """Count stored views per hour of day and write one report file of
    ``hour<TAB>count`` lines ascending by hour; fails if ``path`` exists.
    At most 24 rows reach the single writing task."""
    counts = pageviews.page_views_by_hour(rows, tz=tz)
    reports.write_report(counts, "hour_of_day", "view_count", path, single_file=True)


def hourly_views_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly view report over the whole stored table, written and read
    back."""
    path = run_path(spark, "hourly_views_report")
    write_hourly_report(tables.page_view_rows(spark, tables_dir), path)
    return reports.read_report(spark, path, "hour_of_day", "long", "view_count", "long")


def latest_cells(events: DataFrame) -> DataFrame:
    """One row per key of the keyable events: each cell holds the non-NULL
    value of the key's event with the largest ``seq``."""
    keyed_events = pageviews.key_page_views(pageviews.keyable(events))
    return upsert.latest_values(keyed_events, KEY, CELLS, "seq")


def load_page_views(
    events: DataFrame,
    output_path: str,
    quarantine_path: str,
    existing: DataFrame | None = None,
) -> None:
    """Bulk-load events into a keyed page-view table at ``output_path``.

    Events without user id or time are set aside at ``quarantine_path``.
    Re-sent events collapse so the last write per cell wins; when an
    ``existing`` table is given, its rows rank below every event and are
    merged in. The table is written in row-key order.
    """
    keyed.write_quarantine(pageviews.unkeyable(events), quarantine_path)
    table = latest_cells(events)
    if existing is None:
        keyed.write_keyed_table(table, KEY, output_path)
    else:
        keyed.write_key_ranges(upsert.merge_latest(existing, table, KEY, CELLS), KEY, output_path)


def page_view_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed page-view table built from ``view_events``, read back."""
    output = run_path(spark, "page_view_table")
    load_page_views(tables.view_events(spark, tables_dir), output, run_path(spark, "page_view_events_rejected"))
    return spark.read.parquet(output)


def page_view_table_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``view_events`` merged into ``page_view_rows``; the new table version
    is written to a new location and read back."""
    output = run_path(spark, "page_view_table")
    load_page_views(
        tables.view_events(spark, tables_dir),
        output,
        run_path(spark, "page_view_events_rejected"),
        existing=tables.page_view_rows(spark, tables_dir),
    )
    return spark.read.parquet(output)


def resent_view_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row keys carried by more than one event, with re-send statistics."""
    return pageviews.resent_events(tables.view_events(spark, tables_dir))


def fold_change_log(stored: DataFrame, changes: DataFrame, output_path: str, state_path: str) -> None:
    """Write a new version of the keyed page-view table: ``stored`` with the
    logged writes of ``changes`` on top, in row-key order.

    Of the writes to a cell, the one with the largest ``seq`` counts. The
    highest ``batch_id`` folded in is recorded at ``state_path``, so the next
    fold can start after it. Both locations must be new."""
    latest = upsert.latest_values(changes, KEY, CELLS, "seq")
    keyed.write_key_ranges(upsert.merge_latest(stored, latest, KEY, CELLS), KEY, output_path)
    keyed.write_table(changes.agg(F.max("batch_id").alias("batch_id")), state_path)


def page_view_change_log_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``view_changes`` folded into ``page_view_rows``; the new version is read back."""
    output = run_path(spark, "page_view_version")
    stored, changes = tables.page_view_rows(spark, tables_dir), tables.view_changes(spark, tables_dir)
    fold_change_log(stored, changes, output, f"{output}_folded")
    return spark.read.parquet(output)


def page_view_user_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored page views with missing user ids restored from all ids that
    the table and the events know, written as a new table version."""
    rows = tables.page_view_rows(spark, tables_dir)
    known = rows.select("user_id").union(tables.view_events(spark, tables_dir).select("user_id"))
    output = run_path(spark, "page_view_user_repair")
    keyed.write_keyed_table(pageviews.repair_users(rows, known), "row_key", output)
    return spark.read.parquet(output)


def page_view_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of each user, from the stored row keys."""
    return pageviews.visits(tables.page_view_rows(spark, tables_dir))


def page_view_generation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As many made-up views as ``view_events`` has rows, loaded into a keyed
    table to test the load at that size. Returns the views."""
    views = pageviews.generate_page_views(spark, tables.view_events(spark, tables_dir).count())
    keyed.write_keyed_table(upsert.latest_values(views, KEY, CELLS, "seq"), KEY, run_path(spark, "generated_page_views"))
    return views.select("seq", "user_id", "page", "ts_ms", KEY)


def active_users_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct and returning users of each week and month. The summaries of all
    days are stored first, and only these are read for the periods."""
    path = run_path(spark, "daily_users")
    keyed.write_table(audience.daily_users(tables.page_view_rows(spark, tables_dir)), path)
    return audience.active_users(spark.read.parquet(path))


def page_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages by the importance of the pages from which users reach them."""
    return audience.page_importance(tables.page_view_rows(spark, tables_dir))


def write_version(stored: DataFrame, changes: DataFrame, name: str, path: str, buckets: int) -> None:
    """Store ``stored`` with the logged writes ``changes`` on top as the table
    ``name`` at ``path``, in ``buckets`` by row key. The write with the largest
    ``seq`` counts, for each cell."""
    latest = upsert.latest_values(changes, KEY, CELLS, "seq").withColumn("seq", F.lit(1))
    both = stored.select(KEY, *CELLS, F.lit(0).alias("seq")).unionByName(latest).repartition(buckets, KEY)
    table = upsert.latest_values(both, KEY, CELLS, "seq")
    table.write.format("parquet").bucketBy(buckets, KEY).sortBy(KEY).option("path", path).saveAsTable(name)


def version_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The rows that differ between two versions of the keyed page-view table:
    ``row_key, change`` (``added``, ``removed`` or ``changed``) and both versions' cells.
    Versions stored in equal buckets are compared without a shuffle."""
    old = old.select(KEY, *[F.col(c).alias(f"old_{c}") for c in CELLS], F.lit(True).alias("in_old"))
    new = new.select(KEY, *[F.col(c).alias(f"new_{c}") for c in CELLS], F.lit(True).alias("in_new"))
    same = F.lit(True)
    for c in CELLS:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    change = F.when(F.col("in_old").isNull(), "added").when(F.col("in_new").isNull(), "removed").when(~same, "changed")
    joined = old.join(new, KEY, "full").withColumn("change", change).where(F.col("change").isNotNull())
    return joined.select(KEY, "change", *[f"{v}_{c}" for v in ("old", "new") for c in CELLS])


def page_view_version_changes(spark: SparkSession, tables_dir: str, buckets: int | None = None) -> DataFrame:
    """What differs between the stored table after the even batches of
    ``view_changes`` and after the odd ones. ``buckets`` defaults to the session's
    shuffle partitions."""
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored, changes = tables.page_view_rows(spark, tables_dir), tables.view_changes(spark, tables_dir)
    versions = []
    for odd in (0, 1):
        path = run_path(spark, "page_view_versions")
        name = f"page_views_{path.rpartition('/')[2]}"
        write_version(stored, changes.where(F.pmod("batch_id", F.lit(2)) == odd), name, path, buckets)
        versions.append(spark.table(name))
    return version_changes(*versions)
