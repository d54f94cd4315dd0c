"""Jobs over raw on-time flight lines and the stored per-flight totals table."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import cells, delays, flights, prediction, upsert
from tallyframe.sources import keyed, tables
from tallyframe.sources.locations import materialize, run_path

TOTALS_KEY = "flight_number"
TOTALS_COLUMNS = ["flight_number", "total_dep_delay", "note"]


def departure_delay_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net departure delay per flight number; lines the strict rule rejects
    are skipped."""
    return flights.departure_delay_totals(tables.flight_lines(spark, tables_dir), on_error="drop")


def write_departure_totals(lines: DataFrame, path: str, on_error: str = "fail") -> None:
    """Write departure totals to ``path``. Under ``fail`` a malformed line
    aborts the write job, and Spark's commit protocol then leaves no data
    file behind."""
    keyed.write_table(flights.departure_delay_totals(lines, on_error), path)


def departure_delay_totals_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure totals under the strict policy: any malformed non-header
    line fails the job, which writes nothing. On success the written totals
    are read back."""
    path = run_path(spark, "departure_delay_totals_strict")
    write_departure_totals(tables.flight_lines(spark, tables_dir), path, on_error="fail")
    return spark.read.parquet(path)


def arrival_delay_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncated mean arrival delay of flights late on balance; lines without
    a flight number are skipped."""
    return flights.arrival_delay_averages(tables.flight_lines(spark, tables_dir), on_error="drop")


def arrival_delay_averages_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival means where a line without a flight number fails the job,
    which writes nothing. On success the written means are read back."""
    path = run_path(spark, "arrival_delay_averages_strict")
    means = flights.arrival_delay_averages(tables.flight_lines(spark, tables_dir), on_error="fail")
    keyed.write_table(means, path)
    return spark.read.parquet(path)


def parse_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, damage-tolerant flight records, one per non-header row."""
    return flights.parse_flights(tables.flight_lines(spark, tables_dir))


def flight_line_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every distinct line. Rejected lines are also set aside, each
    once, with file name and offset."""
    lines = tables.flight_lines(spark, tables_dir)
    rejected = flights.rejected_departure_lines(lines).dropDuplicates(["file_name", "line_offset"])
    keyed.write_quarantine(rejected, run_path(spark, "flight_lines_rejected"))
    return flights.validate_flight_lines(lines)


def flight_delay_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure total and late-flight arrival mean per flight number."""
    return flights.flight_delay_summary(tables.flight_lines(spark, tables_dir))


def delay_table_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure totals in keyed-store cell layout."""
    return cells.delay_total_cells(departure_delay_totals(spark, tables_dir))


def arrival_mean_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late-flight arrival means in keyed-store cell layout."""
    return cells.arrival_mean_cells(arrival_delay_averages(spark, tables_dir))


def approx_dep_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile departure delay per flight."""
    return flights.departure_delay_quantiles(tables.flight_lines(spark, tables_dir))


def refresh_totals(stored: DataFrame, batch_totals: DataFrame) -> DataFrame:
    """Stored totals with ``batch_totals`` upserted: a batch total replaces
    the stored one (never adds to it); notes and untouched rows survive.
    ``written_ms`` becomes the current time where a total is new or changed."""
    written = ("written_ms", F.unix_millis(F.current_timestamp())) if "written_ms" in stored.columns else None
    return upsert.merge_latest(stored, batch_totals, TOTALS_KEY, ["total_dep_delay"], written)


def refresh_air_totals(lines: DataFrame, stored: DataFrame, output_path: str, quarantine_path: str) -> None:
    """Upsert this batch's departure totals into the stored totals table.

    Rejected lines go to ``quarantine_path`` with file name, offset and text,
    each once with its number of copies. The merged table is written to
    ``output_path``, which must not exist yet. Applying the same lines to the
    result again gives the same table. Totals and rejected lines come from one
    pass over the lines, saved once in the shared work folder.
    """
    groups = materialize(flights.departures_or_rejected(lines))
    keyed.write_quarantine(flights.rejected_of(groups), quarantine_path)
    batch = groups.where(F.col("rejected").isNull()).select(TOTALS_KEY, F.col("total").alias("total_dep_delay"))
    keyed.write_key_ranges(refresh_totals(stored, batch), TOTALS_KEY, output_path)


def air_delay_table_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure totals of ``flight_lines`` upserted into ``air_totals``;
    the new table version is read back."""
    output = run_path(spark, "air_totals")
    refresh_air_totals(
        tables.flight_lines(spark, tables_dir),
        tables.air_totals(spark, tables_dir),
        output,
        run_path(spark, "air_totals_rejected"),
    )
    return spark.read.parquet(output).select(*TOTALS_COLUMNS)


def write_file_runs(lines: DataFrame, path: str) -> None:
    """Write the upserts of one run per source file to ``path``, in file order:
    the totals that each file replaces. One pass over the lines makes all."""
    keyed.write_keyed_table(flights.file_delay_totals(lines), "file_name", path)


def replay_file_runs(runs: DataFrame, stored: DataFrame, last_file: str | None = None) -> DataFrame:
    """The totals table after the upserts ``runs`` up to ``last_file`` (all
    without it), in ascending file-name order.

    A run replaces the totals of the flights that its file holds, so a flight
    has the total of the last file with a valid line for it.
    """
    if last_file is not None:
        runs = runs.where(F.col("file_name") <= last_file)
    return refresh_totals(stored, upsert.latest_values(runs, TOTALS_KEY, ["total_dep_delay"], "file_name"))


def monthly_delay_table_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``air_totals`` after replaying one totals run per source file."""
    output = run_path(spark, "air_totals_replayed")
    runs = f"{output}_runs"
    write_file_runs(tables.flight_lines(spark, tables_dir), runs)
    replayed = replay_file_runs(spark.read.parquet(runs), tables.air_totals(spark, tables_dir))
    keyed.write_key_ranges(replayed, TOTALS_KEY, output)
    return spark.read.parquet(output).select(*TOTALS_COLUMNS)


def write_flight_means(lines: DataFrame, output_path: str, quarantine_path: str) -> None:
    """Keyed table of late-flight arrival means, one row per flight number;
    lines without a flight number are set aside, each once with its number of
    copies. Both come from one pass over the lines."""
    groups = materialize(flights.arrivals_or_rejected(lines))
    keyed.write_quarantine(flights.rejected_of(groups), quarantine_path)
    keyed.write_keyed_table(flights.late_means(groups.where(F.col("rejected").isNull())), TOTALS_KEY, output_path)


def flight_means_table_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late-flight arrival means written as a keyed table and read back."""
    output = run_path(spark, "flight_means")
    write_flight_means(tables.flight_lines(spark, tables_dir), output, run_path(spark, "flight_means_rejected"))
    return spark.read.parquet(output)


def write_delay_tables(lines: DataFrame, totals_path: str, means_path: str, quarantine_path: str) -> None:
    """Both per-flight delay tables from one pass over ``lines``: net
    departure delays at ``totals_path`` and mean arrival delays of flights late
    on balance at ``means_path``, each in key order. Lines that the strict
    departure rule rejects go to ``quarantine_path``, each once with its number of
    copies."""
    groups = materialize(flights.delays_and_rejected(lines))
    keyed.write_quarantine(flights.rejected_of(groups), quarantine_path)
    sums = [F.sum(c).alias(c) for c in ("dep_total", "arr_total", "lines")]
    per_flight = materialize(flights.delay_summary_of(groups.where(F.col(TOTALS_KEY).isNotNull()).groupBy(TOTALS_KEY).agg(*sums)))
    for column, path in (("total_dep_delay", totals_path), ("avg_arr_delay", means_path)):
        keyed.write_keyed_table(per_flight.where(F.col(column).isNotNull()).select(TOTALS_KEY, column), TOTALS_KEY, path)


def delay_tables_from_files(spark: SparkSession, input_path: str, output_root: str) -> DataFrame:
    """Reads the on-time text files at ``input_path`` and stores ``totals``,
    ``means`` and ``rejected`` under ``output_root``. Returns the two stored
    tables side by side, one row per flight number in either."""
    totals, means, rejected = (f"{output_root.rstrip('/')}/{name}" for name in ("totals", "means", "rejected"))
    write_delay_tables(tables.read_text_files(spark, input_path), totals, means, rejected)
    return spark.read.parquet(totals).join(spark.read.parquet(means), TOTALS_KEY, "full")


RECORD_COLUMNS = [
    "file_name", "line_offset", "year", "month", "day", "flight_number", "tail_number",
    "arr_delay", "dep_delay", "origin", "dest", "distance", "parse_ok",
]


def write_flight_records(lines: DataFrame, output_path: str) -> None:
    """Typed flight-record table, damaged lines kept and flagged, partitioned
    by the month folder of each line's source file (``source_month``), so
    reads of some months skip the rest. There are few distinct months, so
    each task writes to few folders."""
    records = flights.parse_flights(lines).withColumn("source_month", flights.file_month(F.col("file_name")))
    records.write.mode("errorifexists").partitionBy("source_month").parquet(output_path)


def read_flight_records(spark: SparkSession, path: str) -> DataFrame:
    """The typed flight-record table without its partition column."""
    return spark.read.parquet(path).select(*RECORD_COLUMNS)


def flight_record_table_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed flight records written as a table and read back."""
    output = run_path(spark, "flight_records")
    write_flight_records(tables.flight_lines(spark, tables_dir), output)
    return read_flight_records(spark, output)


def duplicate_flight_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight lines delivered more than once, with their number of copies."""
    lines = tables.flight_lines(spark, tables_dir)
    path = run_path(spark, "flight_line_copies")
    keyed.write_table(flights.line_copies(lines), path)
    return flights.duplicate_lines(lines, spark.read.parquet(path))


def misfiled_flight_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight lines whose record month differs from their file's month."""
    return flights.misfiled_lines(tables.flight_lines(spark, tables_dir))


def flight_line_status_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: distinct, header, valid, rejected and clean lines."""
    return flights.line_status_by_file(tables.flight_lines(spark, tables_dir))


def airport_delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures, arrivals and mean delays per airport."""
    return flights.airport_delays(tables.flight_lines(spark, tables_dir))


def aircraft_delay_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every leg with the delay that its aircraft brought along that day."""
    return delays.aircraft_days(tables.flight_lines(spark, tables_dir))


def airport_delay_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The days on which an airport's usual departure delay shifts."""
    return delays.delay_shifts(delays.daily_departure_delays(tables.flight_lines(spark, tables_dir)))


def flight_delay_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each flight of October to December is to arrive late, learned
    from January to September. The model is stored, and the stored one scores."""
    rows = prediction.flights_before_departure(tables.flight_lines(spark, tables_dir))
    path = run_path(spark, "flight_lateness_model")
    prediction.fit_lateness(rows.where("month BETWEEN 1 AND 9")).write().save(path)
    return prediction.lateness(rows.where("month BETWEEN 10 AND 12"), PipelineModel.load(path))
