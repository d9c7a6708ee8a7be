"""Compare approximate results with exact ones, including on data that exceeds sketch capacity."""

from __future__ import annotations

import numpy as np
import pytest

from footfall.queries import estimates, reports_sql
from tests.sql_comparison import run_sql


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory) -> str:
    """Write three apps' events with heavy hitters and more tokens and sessions than fit a sketch."""
    folder = tmp_path_factory.mktemp("crowded")
    spark.range(3_000_000, numPartitions=8).selectExpr(
        "concat('app', id % 3) AS appkey",
        """CASE WHEN id % 1000 < 20 THEN 'just heavy' WHEN id % 1000 < 29 THEN 'just light'
                WHEN id % 1000 < 100 THEN ''
                ELSE string(pmod(xxhash64(id), 50000000)) END AS token""",
        "string(id DIV 12) AS session_id",
        "TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(0, 0, 0, pmod(hash(id), 9999)) AS utc_ts",
        "date_add(DATE '2025-01-30', int(id DIV 750000)) AS log_date",
    ).write.parquet(f"{folder}/app_events.parquet")
    return str(folder)


@pytest.fixture(params=["sample_dir", "odd_dir", "crowded_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def join_with_exact_results(result, sql, data_dir, keys):
    estimated = result.toPandas()
    exact = run_sql(sql, data_dir).to_pandas()
    joined = estimated.merge(exact, on=keys, validate="one_to_one")
    assert len(joined) == len(estimated) == len(exact) > 0
    return joined


def test_active_users(spark, data_dir):
    result = estimates.approx_active_users(spark, data_dir)
    keys = ["grain", "period", "appkey"]
    joined = join_with_exact_results(result, reports_sql.USERS_SESSIONS, data_dir, keys)
    assert (joined.users_estimate >= 1).all()
    assert (abs(joined.users_estimate - joined.users) <= 0.03 * joined.users).all()


def test_session_length_quantiles(spark, data_dir):
    sql = f"""SELECT period, appkey, list(length_s) AS lengths
              FROM ({reports_sql.SESSION_DURATIONS}) WHERE grain = 'month' GROUP BY ALL"""
    result = estimates.approx_session_length_quantiles(spark, data_dir)
    for row in join_with_exact_results(
        result, sql, data_dir, ["period", "appkey"]
    ).itertuples():
        assert row.sessions == len(row.lengths)
        for quantile, length in {
            0.5: row.p50_s,
            0.9: row.p90_s,
            0.99: row.p99_s,
        }.items():
            assert length in row.lengths
            assert np.sum(row.lengths < length) <= (quantile + 0.001) * row.sessions + 1
            assert (
                np.sum(row.lengths <= length) >= (quantile - 0.001) * row.sessions - 1
            )


def test_heavy_tokens(spark, data_dir):
    sql = """SELECT appkey, token, count(*) AS records,
                    sum(count(*)) OVER (PARTITION BY appkey)::BIGINT AS total
             FROM app_events GROUP BY appkey, token QUALIFY 100 * records >= total"""
    result = estimates.approx_heavy_tokens(spark, data_dir).toPandas()
    candidates = (
        run_sql(sql, data_dir)
        .to_pandas()
        .merge(result, how="left", validate="one_to_one")
    )
    detected = candidates.dropna()
    missed = candidates[candidates.records_estimate.isna()]
    assert len(detected) == len(result) > 0
    assert (50 * missed.records < missed.total).all()
    assert (detected.app_records == detected.total).all()
    assert (
        abs(detected.records_estimate - detected.records) <= 0.005 * detected.total
    ).all()


def test_audience_overlap(spark, data_dir):
    sql = """
        WITH busiest AS (
            SELECT appkey, count(DISTINCT token) AS tokens FROM app_events
            GROUP BY ALL ORDER BY count(*) DESC, appkey LIMIT 20),
        users AS (SELECT DISTINCT appkey, token FROM app_events),
        common AS (
            SELECT a.appkey AS app_a, b.appkey AS app_b, count(*) AS shared
            FROM users a JOIN users b USING (token) GROUP BY ALL)
        SELECT a.appkey AS app_a, b.appkey AS app_b, coalesce(c.shared, 0) AS shared,
               a.tokens + b.tokens - coalesce(c.shared, 0) AS either
        FROM busiest a JOIN busiest b ON a.appkey < b.appkey
        LEFT JOIN common c ON c.app_a = a.appkey AND c.app_b = b.appkey"""
    result = estimates.approx_audience_overlap(spark, data_dir)
    joined = join_with_exact_results(result, sql, data_dir, ["app_a", "app_b"])
    error = abs(joined.shared_estimate - joined.shared)
    assert (error <= 0.05 * joined.shared + 0.0005 * joined.either).all()


@pytest.mark.parametrize(
    "query",
    [
        estimates.approx_active_users,
        estimates.approx_session_length_quantiles,
        estimates.approx_heavy_tokens,
        estimates.approx_audience_overlap,
    ],
)
def test_empty_log_returns_no_estimates(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
