"""Models per action, retraining with landed lines, and the bucket scheme backtest on built rows."""

from __future__ import annotations

import math

import pytest

from swingtake.operators import model as mdl
from swingtake.operators.bucket_schemes import scheme_backtest
from swingtake.operators.decisions import kept_rows

FEW = mdl.BoostSettings(n_trees=3, max_depth=3, learning_rate=0.3)


def test_bucket_schemes_by_hand(spark):
    # Season 2022 teaches 2023 and the other way round.  All are takes; 1 ft and 1.2 ft off the zone's top.
    rows = spark.createDataFrame(
        [(2022, 0.1, 4.5, 0.2), (2022, 0.1, 4.7, 0.4), (2022, 0.1, 2.0, -0.1),
         (2023, 0.1, 4.5, 0.5), (2023, 0.1, 2.0, -0.2), (2023, 0.1, 2.0, None)],
        "season int, plate_x double, plate_z double, delta_re double")
    rows = rows.selectExpr("*", "'ball' AS description", "'FF' AS pitch_type", "0 AS balls", "0 AS strikes")
    got = {(r["scheme"], r["season"]): tuple(r[2:]) for r in scheme_backtest(kept_rows(rows), min_obs=1).collect()}
    assert len(got) == 6
    # One bucket outside: 2022 gives it 0.3, so 2023 errs by 0.2 there and by 0.1 inside.
    assert got["single", 2023] == (2, 2, 2, pytest.approx((0.04 + 0.01) / 2))
    # Each band has its own value: 1.0 ft lies in band 3, as in 2022, where it is 0.2.
    assert got["bands", 2023] == (2, 2, 2, pytest.approx((0.09 + 0.01) / 2))
    # For 2022 the band of 1.2 ft is unknown; the league's value is (0.5 * 1 - 0.2 * 2) / 3.
    league = (0.5 - 0.4) / 3
    assert got["bands", 2022] == (3, 3, 2, pytest.approx((0.09 + (0.4 - league) ** 2 + 0.01) / 3))
    one = scheme_backtest(kept_rows(rows.where("season = 2022")), min_obs=1).collect()
    assert {tuple(r[2:]) for r in one} == {(3, 0, 0, None)}         # no other season to learn from
    assert scheme_backtest(kept_rows(rows.limit(0))).count() == 0
