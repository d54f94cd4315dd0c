"""Delay statistics and typed records from raw on-time flight lines.

Input is a DataFrame of lines with ``file_name``, ``value`` and, where the
source knows it, ``line_offset``. Only jobs that tell copies of a line apart
need the offset. Lines starting with ``Year`` are headers
wherever they occur and are ignored. Every other row counts, repeated rows
included. The flight number is field 9 taken verbatim, so ``010`` and ``10``
are different flights and carriers and dates merge.

Each statistic is one grouped aggregation over one scan: Spark computes
partial sums per partition before the shuffle, so a flight number carried by a
large share of all lines costs one row per partition on the wire.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions import fields as fl

ON_ERROR_POLICIES = ("drop", "fail")


def _check_policy(on_error: str) -> None:
    if on_error not in ON_ERROR_POLICIES:
        raise ValueError(f"on_error must be one of {ON_ERROR_POLICIES}, got {on_error!r}")


def _origin(lines: DataFrame) -> list[str]:
    """The columns that say where a line comes from."""
    return [c for c in ("file_name", "line_offset") if c in lines.columns]


def _enforce(rows: DataFrame, valid: Column, on_error: str, what: str) -> DataFrame:
    """Keep valid rows; under ``fail`` an invalid row raises instead.

    The check sits in a filter, which the optimizer never prunes, so the job
    fails whichever action runs it (a ``count()`` included) and no output is
    committed.
    """
    if on_error == "drop":
        return rows.where(valid)
    message = F.concat(F.lit(f"{what}: "), F.concat_ws(":", *[F.col(c).cast("string") for c in _origin(rows)]))
    return rows.where(F.when(valid, F.lit(True)).otherwise(F.raise_error(message)))


def with_fields(lines: DataFrame) -> DataFrame:
    """``lines`` with their comma-separated ``fields`` array.

    The array comes out of a one-element ``explode``, which yields exactly
    one row per line. A generator's output is a fresh column, so filters and
    projections on the fields use the array computed once per line; a plain
    projection would be inlined into each of them and split the line again.
    """
    return lines.select("*", F.explode(F.array(fl.split_fields(F.col("value")))).alias("fields"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-header lines with their comma-separated ``fields`` array."""
    return with_fields(lines.where(~fl.is_header(F.col("value"))))


def departure_rule(fields: Column) -> tuple[Column, Column]:
    """The strict departure rule over a line's fields: the delay of field 15
    (0 for ``NA``) and whether the line passes (at least 16 fields and field
    15 either ``NA`` or a 32-bit integer)."""
    delay = fl.delay_or_missing(fl.field(fields, fl.DEP_DELAY))
    return delay, (F.size(fields) >= fl.DEPARTURE_FIELDS) & delay.isNotNull()


def departure_delays(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """``flight_number, dep_delay`` for every line passing the strict rule:
    at least 16 fields and field 15 either ``NA`` (0) or a 32-bit integer."""
    _check_policy(on_error)
    rows = data_lines(lines)
    delay, valid = departure_rule(F.col("fields"))
    rows = _enforce(rows.withColumn("dep_delay", delay), valid, on_error, "malformed flight line")
    return rows.select(fl.field(F.col("fields"), fl.FLIGHT_NUMBER).alias("flight_number"), "dep_delay")


def departure_delay_totals(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """``flight_number, total_dep_delay``: net departure delay per flight.

    Negative delays offset positive ones and zero or negative totals are kept.
    ``on_error="drop"`` skips lines the strict rule rejects; ``"fail"`` fails
    the whole job on the first one.
    """
    return (
        departure_delays(lines, on_error)
        .groupBy("flight_number")
        .agg(F.sum("dep_delay").cast("long").alias("total_dep_delay"))
    )


def arrival_delays(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """``flight_number, arr_delay`` for every line that has a flight number.

    The delay is field 14 when it is a strict 32-bit integer, else 0 (``NA``,
    blanks, decimals, a missing field): such lines stay in the line count.
    Lines with fewer than 10 fields have no flight number; ``drop`` skips them
    and ``fail`` fails the job.
    """
    _check_policy(on_error)
    rows = _enforce(
        data_lines(lines),
        F.size("fields") >= fl.FLIGHT_NUMBER_FIELDS,
        on_error,
        "flight line without a flight number",
    )
    return rows.select(
        fl.field(F.col("fields"), fl.FLIGHT_NUMBER).alias("flight_number"),
        F.coalesce(fl.strict_int(fl.field(F.col("fields"), fl.ARR_DELAY)), F.lit(0)).alias("arr_delay"),
    )


def _truncated_mean(total: str, lines: str) -> Column:
    return F.expr(f"{total} div {lines}")


def arrival_delay_averages(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """``flight_number, avg_arr_delay`` for flights late on balance.

    Sum and line count travel together through one partial aggregation; only
    flights with a positive sum are kept, and the mean is the integer quotient
    (7 over 2 lines is 3; a positive sum can still give 0).
    """
    return (
        arrival_delays(lines, on_error)
        .groupBy("flight_number")
        .agg(F.sum("arr_delay").alias("total"), F.count(F.lit(1)).alias("lines"))
        .transform(late_means)
    )


def late_means(totals: DataFrame) -> DataFrame:
    """``flight_number, avg_arr_delay`` where the ``total`` over ``lines`` is
    positive."""
    return totals.where(F.col("total") > 0).select(
        "flight_number", _truncated_mean("total", "lines").cast("long").alias("avg_arr_delay")
    )


def flight_delay_summary(lines: DataFrame) -> DataFrame:
    """``flight_number, total_dep_delay, avg_arr_delay`` in one pass.

    Every line valid for the departure rule has a flight number, so both
    statistics come from one grouped aggregation over lines with at least 10
    fields: one scan and one shuffle instead of two aggregations and a join. A
    column is NULL where its statistic has no row for the flight.
    """
    rows = data_lines(lines).where(F.size("fields") >= fl.FLIGHT_NUMBER_FIELDS)
    f = F.col("fields")
    dep, dep_valid = departure_rule(f)
    arr = F.coalesce(fl.strict_int(fl.field(f, fl.ARR_DELAY)), F.lit(0))
    per_flight = rows.groupBy(fl.field(f, fl.FLIGHT_NUMBER).alias("flight_number")).agg(
        F.sum(F.when(dep_valid, dep)).cast("long").alias("dep_total"),
        F.sum(arr).alias("arr_total"),
        F.count(F.lit(1)).alias("lines"),
    )
    return delay_summary_of(per_flight)


def delay_summary_of(per_flight: DataFrame) -> DataFrame:
    """``flight_number, total_dep_delay, avg_arr_delay`` from each flight's
    ``dep_total``, ``arr_total`` and ``lines``."""
    late = F.col("arr_total") > 0
    return per_flight.where(F.col("dep_total").isNotNull() | late).select(
        "flight_number",
        F.col("dep_total").alias("total_dep_delay"),
        F.when(late, _truncated_mean("arr_total", "lines")).cast("long").alias("avg_arr_delay"),
    )


def parse_flights(lines: DataFrame) -> DataFrame:
    """Typed flight records, tolerant of damage.

    Fields fill in order (year, month, day, flight number, tail number,
    arrival delay, departure delay, origin, destination, distance) and filling
    stops at the first missing field or bad delay: later strings are NULL and
    later delays 0, and the bad delay itself is 0. ``NA`` delays are 0 and a
    distance starting with ``NA`` is NULL. ``parse_ok`` is true exactly when
    there are at least 19 fields and both delays passed. Header lines are
    dropped; every other row gives one record.
    """
    rows = data_lines(lines)
    f = F.col("fields")
    n = F.size(f)
    arr = fl.delay_or_missing(fl.field(f, fl.ARR_DELAY))
    arr_ok = arr.isNotNull()
    dep = fl.delay_or_missing(fl.field(f, fl.DEP_DELAY))
    dep_ok = arr_ok & dep.isNotNull()
    distance = fl.field(f, fl.DISTANCE)
    return rows.select(
        *_origin(lines),
        fl.field(f, fl.YEAR).alias("year"),
        fl.field(f, fl.MONTH).alias("month"),
        fl.field(f, fl.DAY).alias("day"),
        fl.field(f, fl.FLIGHT_NUMBER).alias("flight_number"),
        fl.field(f, fl.TAIL_NUMBER).alias("tail_number"),
        F.coalesce(arr, F.lit(0)).alias("arr_delay"),
        F.when(dep_ok, dep).otherwise(F.lit(0)).alias("dep_delay"),
        F.when(dep_ok, fl.field(f, fl.ORIGIN)).alias("origin"),
        F.when(dep_ok, fl.field(f, fl.DEST)).alias("dest"),
        F.when(dep_ok & ~fl.is_missing(distance), distance).alias("distance"),
        ((n >= fl.RECORD_FIELDS) & dep_ok).alias("parse_ok"),
    )


def validate_flight_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct line (``file_name, line_offset``) with its
    ``status`` (``header``, ``valid`` or ``rejected`` under the strict
    departure rule) and the tolerant ``parse_ok`` flag (NULL for headers).

    Copies of a line are collapsed by a grouped aggregation on the line's
    identity, pre-aggregated per partition, before any parsing.
    """
    return _classified(lines.groupBy("file_name", "line_offset").agg(F.any_value("value").alias("value")))


def _classified(lines: DataFrame) -> DataFrame:
    """``lines`` with ``status`` and ``parse_ok``."""
    f = F.col("fields")
    header = fl.is_header(F.col("value"))
    n = F.size(f)
    dep, valid = departure_rule(f)
    arr = fl.delay_or_missing(fl.field(f, fl.ARR_DELAY))
    return with_fields(lines).select(
        "file_name",
        "line_offset",
        "value",
        F.when(header, F.lit("header")).when(valid, F.lit("valid")).otherwise(F.lit("rejected")).alias("status"),
        F.when(~header, (n >= fl.RECORD_FIELDS) & arr.isNotNull() & dep.isNotNull()).alias("parse_ok"),
    )


def departure_delay_quantiles(lines: DataFrame, accuracy: int = 2000) -> DataFrame:
    """``flight_number, n_delays, p50, p90`` over lines whose field 15 is a
    strict integer (``NA`` lines carry no delay and are not used).

    ``n_delays`` is exact. The percentiles come from Spark's mergeable
    quantile sketch with relative rank error ``1 / accuracy``; per-partition
    sketches are merged after the shuffle, so a flight on a large share of
    lines holds a bounded sketch, not its values. With fewer than
    ``accuracy`` values the sketch keeps every value and the ranks are exact.
    """
    rows = data_lines(lines)
    f = F.col("fields")
    delay = fl.strict_int(fl.field(f, fl.DEP_DELAY))
    used = rows.where((F.size(f) >= fl.DEPARTURE_FIELDS) & delay.isNotNull()).select(
        fl.field(f, fl.FLIGHT_NUMBER).alias("flight_number"), delay.alias("delay")
    )
    return (
        used.groupBy("flight_number")
        .agg(
            F.count(F.lit(1)).alias("n_delays"),
            F.percentile_approx("delay", [0.5, 0.9], accuracy).alias("q"),
        )
        .select(
            "flight_number",
            "n_delays",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
        )
    )


def file_delay_totals(lines: DataFrame) -> DataFrame:
    """``file_name, flight_number, total_dep_delay``: the departure totals one
    run over each source file would produce (strict rule, invalid lines
    skipped)."""
    delay, valid = departure_rule(F.col("fields"))
    return (
        data_lines(lines)
        .where(valid)
        .groupBy("file_name", fl.field(F.col("fields"), fl.FLIGHT_NUMBER).alias("flight_number"))
        .agg(F.sum(delay).cast("long").alias("total_dep_delay"))
    )


def rejected_departure_lines(lines: DataFrame) -> DataFrame:
    """Non-header lines the strict departure rule rejects, with their origin
    (the columns of ``lines``), for quarantine."""
    _, valid = departure_rule(F.col("fields"))
    return data_lines(lines).where(~valid).select(*lines.columns)


def _per_flight_or_rejected(lines: DataFrame, valid: Column, total: Column) -> DataFrame:
    """One row per flight number over the ``valid`` lines (``flight_number``,
    ``total``, ``lines``) and one per distinct other line (``rejected``, the
    line with its origin, and ``lines``, its copies).

    Lines are read and parsed once for both, and only rejected text is shuffled.
    """
    flight = F.when(valid, fl.field(F.col("fields"), fl.FLIGHT_NUMBER)).alias("flight_number")
    rejected = F.when(~valid, F.struct(*lines.columns)).alias("rejected")
    return data_lines(lines).groupBy(flight, rejected).agg(F.sum(total).cast("long").alias("total"), F.count(F.lit(1)).alias("lines"))


def departures_or_rejected(lines: DataFrame) -> DataFrame:
    """Departure delay totals per flight, and the lines that the strict
    departure rule rejects, from one pass over ``lines``."""
    delay, valid = departure_rule(F.col("fields"))
    return _per_flight_or_rejected(lines, valid, delay)


def arrivals_or_rejected(lines: DataFrame) -> DataFrame:
    """Arrival delay totals per flight, and the lines without a flight number,
    from one pass over ``lines``."""
    f = F.col("fields")
    delay = F.coalesce(fl.strict_int(fl.field(f, fl.ARR_DELAY)), F.lit(0))
    return _per_flight_or_rejected(lines, F.size(f) >= fl.FLIGHT_NUMBER_FIELDS, delay)


def delays_and_rejected(lines: DataFrame) -> DataFrame:
    """What both delay statistics need, and the lines that the strict departure
    rule rejects, from one pass over ``lines``: one row per flight number
    over the lines that pass (``rejected`` is NULL), and one per distinct other line,
    which may still count for the arrival delays of its flight."""
    f = F.col("fields")
    dep, valid = departure_rule(f)
    flight = F.when(F.size(f) >= fl.FLIGHT_NUMBER_FIELDS, fl.field(f, fl.FLIGHT_NUMBER))
    arr = F.coalesce(fl.strict_int(fl.field(f, fl.ARR_DELAY)), F.lit(0))
    return data_lines(lines).groupBy(flight.alias("flight_number"), F.when(~valid, F.struct(*lines.columns)).alias("rejected")).agg(
        F.sum(F.when(valid, dep)).cast("long").alias("dep_total"), F.sum(arr).alias("arr_total"), F.count(F.lit(1)).alias("lines")
    )


def rejected_of(groups: DataFrame) -> DataFrame:
    """The rejected lines among ``groups``, each once, with their ``copies``."""
    return groups.where(F.col("rejected").isNotNull()).select("rejected.*", F.col("lines").alias("copies"))


def line_copies(lines: DataFrame) -> DataFrame:
    """``file_name, line_offset, copies`` for every line delivered more than
    once (rows equal in file name and offset are copies). No text is read."""
    return lines.groupBy("file_name", "line_offset").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def duplicate_lines(lines: DataFrame, copies: DataFrame) -> DataFrame:
    """The lines listed in ``copies`` with their text: ``file_name,
    line_offset, value, copies``.

    With ``copies`` read from a stored table Spark knows its size, and while it
    is small no line text is shuffled but that of the copies.
    """
    return (
        lines.join(copies, ["file_name", "line_offset"])
        .groupBy("file_name", "line_offset")
        .agg(F.any_value("value").alias("value"), F.any_value("copies").alias("copies"))
    )


# Year and month folders of a source file, e.g. ``ontime/2008/03/part.csv``.
FILE_MONTH_PATTERN = r"(^|/)([0-9]{4}/[0-9]{2})/"


def file_month(file_name: Column) -> Column:
    """``YYYY-MM`` of a file's ``<year>/<month>/`` folders, NULL without them.

    One match captures ``YYYY/MM``; the slash then becomes a dash.
    """
    folders = F.regexp_extract(file_name, FILE_MONTH_PATTERN, 2)
    return F.when(folders != "", F.translate(folders, "/", "-"))


def misfiled_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines whose record month differs from the month folder of
    the file holding them.

    Only lines whose file name has ``<year>/<month>/`` folders and whose
    fields 0 (year) and 1 (month) are strict integers are judged. Output:
    ``file_name, line_offset, file_month, record_month`` with months as
    ``YYYY-MM``. A per-file replay credits such lines to the wrong month, so
    they are worth re-filing first. Misfiled rows are a small share, so they
    are filtered before copies are collapsed.
    """
    f = F.col("fields")
    year = fl.strict_int(fl.field(f, fl.YEAR))
    month = fl.strict_int(fl.field(f, fl.MONTH))
    judged = data_lines(lines).select(
        "file_name",
        "line_offset",
        file_month(F.col("file_name")).alias("file_month"),
        F.when(year.isNotNull() & month.isNotNull(), F.format_string("%04d-%02d", year, month)).alias("record_month"),
    )
    return judged.where(F.col("file_month") != F.col("record_month")).distinct()


def line_status_by_file(lines: DataFrame) -> DataFrame:
    """Per source file: ``lines`` (distinct lines), ``header_lines``,
    ``valid_lines``, ``rejected_lines`` (strict departure rule) and
    ``clean_records`` (tolerant parse flag true), an ingestion health report.

    Lines are classified where they are read, and copies collapse on the
    line's identity and status, so no line text is shuffled. The per-file
    counts are a second, partially aggregated grouping, so a file holding a
    large share of all lines costs one row per partition in the shuffle.
    """
    status = _classified(lines).select("file_name", "line_offset", "status", "parse_ok").distinct()

    def count_where(condition: Column) -> Column:
        return F.count(F.when(condition, F.lit(1)))

    return status.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        count_where(F.col("status") == "header").alias("header_lines"),
        count_where(F.col("status") == "valid").alias("valid_lines"),
        count_where(F.col("status") == "rejected").alias("rejected_lines"),
        count_where(F.col("parse_ok")).alias("clean_records"),
    )


def airport_delays(lines: DataFrame) -> DataFrame:
    """Per airport its ``departures`` and ``arrivals`` and their mean delays
    ``avg_dep_delay`` and ``avg_arr_delay`` (NULL where there are none).

    Only lines that parse cleanly count, repeats included; a missing delay is 0.
    Each record becomes one departure and one arrival, so both ends come from
    one scan and one partially aggregated grouping, and a hub costs one row per
    partition in the shuffle.
    """
    none = F.lit(None).cast("int")
    departure = F.struct(F.col("origin").alias("airport"), F.col("dep_delay").alias("dep"), none.alias("arr"))
    arrival = F.struct(F.col("dest").alias("airport"), none.alias("dep"), F.col("arr_delay").alias("arr"))
    ends = parse_flights(lines).where("parse_ok").select(F.inline(F.array(departure, arrival)))
    return ends.groupBy("airport").agg(
        F.count("dep").alias("departures"),
        F.avg("dep").alias("avg_dep_delay"),
        F.count("arr").alias("arrivals"),
        F.avg("arr").alias("avg_arr_delay"),
    )
