"""Build small pitch tables for tests: defaults for every column, overrides per row."""

from __future__ import annotations

import datetime as dt

PITCH_SCHEMA = (
    "src_order bigint, game_pk bigint, game_date date, game_type string, at_bat_number int, "
    "pitch_number int, batter bigint, pitcher bigint, stand string, p_throws string, "
    "pitch_type string, release_speed double, release_spin_rate double, "
    "release_extension double, plate_x double, plate_z double, pitch_zone int, balls int, "
    "strikes int, outs_when_up int, on_1b bigint, on_2b bigint, on_3b bigint, inning int, "
    "inning_topbot string, description string, pa_result string, des string, "
    "delta_run_exp double, home_team string, away_team string, loaded_at timestamp"
)
COLUMNS = [part.strip().split(" ")[0] for part in PITCH_SCHEMA.split(",")]

DEFAULTS = {
    "game_pk": 1, "game_date": dt.date(2023, 5, 1), "game_type": "R", "at_bat_number": 1,
    "pitch_number": 1, "batter": 10, "pitcher": 20, "stand": "R", "p_throws": "R",
    "pitch_type": "FF", "release_speed": 95.0, "release_spin_rate": 2200.0,
    "release_extension": 6.5, "plate_x": 0.0, "plate_z": 2.0, "pitch_zone": 5, "balls": 0,
    "strikes": 0, "outs_when_up": 0, "on_1b": None, "on_2b": None, "on_3b": None, "inning": 1,
    "inning_topbot": "Top", "description": "ball", "pa_result": None, "des": None,
    "delta_run_exp": 0.0, "home_team": "AAA", "away_team": "BBB",
    "loaded_at": dt.datetime(2023, 5, 2, 3, 0, 0),
}


def pitch_rows(spark, rows: list[dict]):
    """A pitches table; each dict overrides defaults, ``src_order`` defaults to its position."""
    data = []
    for i, r in enumerate(rows):
        full = dict(DEFAULTS, src_order=i + 1)
        full.update(r)
        data.append(tuple(full[c] for c in COLUMNS))
    return spark.createDataFrame(data, PITCH_SCHEMA)
