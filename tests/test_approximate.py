"""Approximate jobs stay within their stated error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from swingtake.plans import pitch_jobs, report_jobs
from swingtake.sources.tables import MEASUREMENTS
from tests.oracle import duckdb_frame


def test_approx_distinct_within_five_percent(spark, mid_dir):
    got = pitch_jobs.approx_distinct_batters(spark, mid_dir).toPandas()
    exact = duckdb_frame(mid_dir, """
        SELECT CAST(year(game_date) AS INTEGER) AS season, game_type, count(*) AS n_records,
          count(DISTINCT batter) AS batters, count(DISTINCT pitcher) AS pitchers
        FROM pitches GROUP BY 1, 2""")
    m = got.merge(exact, on=["season", "game_type"], suffixes=("", "_x"))
    assert len(m) == len(exact) == len(got)
    assert (m["n_records"] == m["n_records_x"]).all()
    for c in ("batters", "pitchers"):
        assert (abs(m[c] - m[f"{c}_x"]) <= 0.05 * m[f"{c}_x"]).all()


def test_approx_medians_are_near_the_median_rank(spark, mid_dir):
    approx = pitch_jobs.approx_group_median_impute(spark, mid_dir).toPandas()
    exact = pitch_jobs.group_median_impute(spark, mid_dir).toPandas()
    raw = pd.read_parquet(f"{mid_dir}/pitches.parquet")
    approx, exact, raw = (t.sort_values("src_order").reset_index(drop=True)
                          for t in (approx, exact, raw))
    assert len(approx) == len(raw)
    for c in MEASUREMENTS:
        present = raw[c].notna() & ~np.isnan(raw[c].astype(float))
        typed = raw["pitch_type"].notna()
        # Rows without a pitch type are nulled by rule; other present values stay.
        assert np.allclose(approx.loc[present & typed, c], raw.loc[present & typed, c])
        assert approx.loc[~typed, c].isna().all()
        filled = ~present & typed
        for ptype, idx in approx[filled].groupby("pitch_type").groups.items():
            values = approx.loc[idx, c].dropna().unique()
            assert len(values) <= 1
            group = raw.loc[present & (raw["pitch_type"] == ptype), c].sort_values().to_numpy()
            if not len(values):
                assert len(group) == 0
                continue
            if len(group) < 100:
                assert values[0] == exact.loc[idx[0], c]
            else:
                lo = np.searchsorted(group, values[0], "left")
                hi = np.searchsorted(group, values[0], "right")
                mid = (len(group) - 1) / 2
                assert lo <= mid + 0.01 * len(group) + 1 and hi >= mid - 0.01 * len(group) - 1


def test_approx_score_quantiles_rank_error(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    got = report_jobs.approx_score_quantiles(spark, data_dir).toPandas()
    scores = np.sort(report_jobs.league_centering(spark, data_dir)
                     .where(F.col("score").isNotNull()).toPandas()["score"].to_numpy())
    batters = np.sort(report_jobs.ranked_batters(spark, data_dir)
                      .toPandas()["decision_adv_per100"].to_numpy())
    assert set(got["level"]) == {"pitch", "batter"}
    for level, values in (("pitch", scores), ("batter", batters)):
        rows = got[got["level"] == level]
        assert len(rows) == 5
        n = len(values)
        for q, v in zip(rows["q"], rows["quantile_value"]):
            lo = np.searchsorted(values, v, "left")
            hi = np.searchsorted(values, v, "right")
            assert lo - 1 <= q * n + 0.01 * n + 1 and hi + 1 >= q * n - 0.01 * n - 1
