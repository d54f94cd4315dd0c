"""Approximate queries against exact answers over the stored tables."""

from __future__ import annotations

import math

import pytest

from table_helpers import duck
from tallyframe.plans import flights, pageviews, text

WORDS = """
    WITH pieces AS (SELECT unnest(regexp_split_to_array(value, '[ \\t\\n\\r\\f]+')) AS token FROM text_lines)
    SELECT replace(token, '“', '') AS word, count(*) AS n FROM pieces WHERE token <> '' GROUP BY 1
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_distinct_words_within_three_percent(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    exact = duck(tables_dir).sql(f"SELECT count(*) FROM ({WORDS})").fetchall()[0][0]
    got = text.approx_distinct_words(spark, tables_dir).collect()
    assert len(got) == 1 and abs(got[0][0] - exact) <= 0.03 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_frequent_words_bounds(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    counts = dict(duck(tables_dir).sql(WORDS).fetchall())
    total = sum(counts.values())
    got = dict(text.approx_frequent_words(spark, tables_dir).collect())
    must = {w for w, n in counts.items() if n >= 0.001 * total}
    assert must <= set(got)
    assert all(counts[w] >= 0.0005 * total and abs(c - counts[w]) <= 0.01 * counts[w] for w, c in got.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_distinct_users_within_five_percent(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    exact = dict(
        duck(tables_dir)
        .sql(
            """
            WITH k AS (
                SELECT user_id, CASE WHEN octet_length(row_key) >= 24 THEN
                    (('0x' || substr(hex(row_key), 33, 16))::UBIGINT::HUGEINT
                     - CASE WHEN substr(hex(row_key), 33, 1) >= '8' THEN 18446744073709551616::HUGEINT ELSE 0 END)::BIGINT
                END AS t
                FROM page_view_rows
            ), v AS (
                SELECT user_id, CASE WHEN t BETWEEN -62135596800000 AND 253402300799999 THEN t ELSE -1 END AS t FROM k
            )
            SELECT ((t % 86400000 + 86400000) % 86400000) // 3600000 AS h, count(DISTINCT user_id)
            FROM v WHERE user_id IS NOT NULL GROUP BY 1
            """
        )
        .fetchall()
    )
    got = dict(pageviews.approx_distinct_users_by_hour(spark, tables_dir).collect())
    assert set(got) == set(exact)
    assert all(abs(got[h] - exact[h]) <= 0.05 * exact[h] for h in exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_quantile_ranks(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    values = dict(
        duck(tables_dir)
        .sql(
            """
            WITH lines AS (
                SELECT string_split(regexp_replace(value, ',+$', ''), ',') AS f
                FROM flight_lines WHERE NOT starts_with(value, 'Year')
            )
            SELECT f[10], list(TRY_CAST(f[16] AS INTEGER))
            FROM lines
            WHERE len(f) >= 16 AND regexp_full_match(f[16], '[+-]?[0-9]+') AND TRY_CAST(f[16] AS INTEGER) IS NOT NULL
            GROUP BY 1
            """
        )
        .fetchall()
    )
    got = {r.flight_number: r for r in flights.approx_dep_delay_quantiles(spark, tables_dir).collect()}
    assert set(got) == set(values)
    for flight, vals in values.items():
        n = len(vals)
        assert got[flight].n_delays == n
        for p, q in ((0.5, got[flight].p50), (0.9, got[flight].p90)):
            target = math.ceil(p * n)
            slack = 0 if n < 100 else 0.01 * n
            below = sum(v < q for v in vals)
            at_or_below = sum(v <= q for v in vals)
            assert below + 1 <= target + slack and at_or_below >= target - slack
