"""The decision chain of one data folder: raw -> cleaned -> features.

Stage tables are written once per input and parameter token under the shared
work folder and read back by every report, so a report never recomputes the
cleaning or the bucket values, and a stopped run resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swingtake.functions.expressions import SWING_LABELS
from swingtake.operators.cleaning import PITCH_BOUNDS, bounds_filter, clean_pitches
from swingtake.operators.decisions import GRID_FT, MIN_OBS, decision_features
from swingtake.operators.run_values import with_run_value
from swingtake.plans.stages import StageStore, derive_token, input_token
from swingtake.sources.tables import (
    DEFAULT_SEASON_RANGES,
    ingest_seasons,
    read_pitches,
    read_players,
    read_run_expectancy,
    table_path,
)


# Cleaned-pitch columns kept in the feature stage for reports beyond the
# feature rows (seasons, strike-zone discipline), so they need no second join.
CARRIED = ("game_date", "pitch_zone")


class DecisionChain:
    """Stage tables of the swing/take decision analysis for one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, min_obs: int = MIN_OBS,
                 ranges=DEFAULT_SEASON_RANGES, root: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.min_obs = min_obs
        self.ranges = tuple(tuple(str(x) for x in r) for r in ranges)
        self.store = StageStore(spark, "decisions", root=root)
        self.source_token = input_token(
            spark, [table_path(data_dir, "pitches"), table_path(data_dir, "run_expectancy")])
        self.counts: dict[str, int] = {}
        self.reused: dict[str, bool] = {}

    # inputs -----------------------------------------------------------------
    def pitches(self) -> DataFrame:
        return read_pitches(self.spark, self.data_dir)

    def run_expectancy(self) -> DataFrame:
        return read_run_expectancy(self.spark, self.data_dir)

    def players(self) -> DataFrame:
        return read_players(self.spark, self.data_dir)

    # stages -----------------------------------------------------------------
    def _token(self, stage: str) -> str:
        if stage == "raw":
            return derive_token(self.source_token, "raw", self.ranges)
        if stage == "cleaned":
            return derive_token(self.source_token, "cleaned", PITCH_BOUNDS)
        if stage == "features":
            return derive_token(self._token("cleaned"), "features", self.min_obs, GRID_FT, SWING_LABELS)
        raise KeyError(stage)

    def _stage(self, name: str, build, partition_by=()) -> DataFrame:
        df, n, reused = self.store.ensure(name, self._token(name), build, partition_by)
        self.counts[name] = n
        self.reused[name] = reused
        return df

    def raw(self) -> DataFrame:
        """Pitches of the season ranges, written partitioned by season."""
        def build():
            return ingest_seasons(self.pitches(), self.ranges).withColumn(
                "season", F.year("game_date"))
        return self._stage("raw", build, partition_by=("season",)).drop("season")

    def cleaned(self) -> DataFrame:
        """Bounded, imputed and deduplicated pitches (all raw rows)."""
        return self._stage("cleaned", lambda: clean_pitches(self.pitches()))

    def feature_table(self) -> DataFrame:
        """The feature stage: feature rows plus the ``CARRIED`` columns for other reports."""
        def build():
            valued, _ = with_run_value(self.cleaned(), self.pitches(), self.run_expectancy())
            return decision_features(valued, self.min_obs, carry=CARRIED)
        return self._stage("features", build)

    def features(self) -> DataFrame:
        """One row per kept cleaned pitch with ``is_swing`` and ``decision_delta``."""
        return self.feature_table().drop(*CARRIED)

    def bounded_count(self) -> int:
        return bounds_filter(self.pitches()).count()
