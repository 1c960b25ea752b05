"""Large tables: rows are shuffled once, and sorted only after that."""

from __future__ import annotations

import re

from swingtake.operators.cleaning import first_delivered
from swingtake.plans import pitch_jobs
from swingtake.session import FIRST_PARTITIONS, apply_recommended_conf
from tests.rows import pitch_rows


def steps(df, capsys) -> list[str]:
    """The plan's shuffles and sorts, the last one first."""
    df.explain()
    return re.findall(r"[-+] (Exchange|Sort)\b", capsys.readouterr().out)


def test_first_records_are_sorted_only_after_the_shuffle(spark, capsys):
    rows = pitch_rows(spark, [{"pitch_number": n} for n in (1, 2, 1)])
    assert steps(first_delivered(rows), capsys) == ["Sort", "Exchange"]
    assert sorted(r["src_order"] for r in first_delivered(rows).collect()) == [1, 2]


def test_redelivery_audit_shuffles_once(spark, tmp_path, capsys):
    rows = [{"pitch_number": 1}, {"pitch_number": 2}, {"pitch_number": 1}, {"pitch_number": 2, "balls": 1}]
    pitch_rows(spark, rows).write.parquet(f"{tmp_path}/pitches.parquet")
    audit = pitch_jobs.redelivered_pitches(spark, str(tmp_path))
    assert steps(audit, capsys) == ["Sort", "Exchange"]
    assert sorted((r["pitch_number"], r["n_records"], r["n_versions"], r["corrected"]) for r in audit.collect()) == [
        (1, 2, 1, False), (2, 2, 2, True)]


def test_shuffles_start_with_enough_partitions(spark):
    apply_recommended_conf(spark)
    assert int(spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")) >= FIRST_PARTITIONS


def test_seasons_are_written_without_a_sort(spark, tmp_path):
    apply_recommended_conf(spark)
    spark.sql(f"CREATE TABLE by_season (id BIGINT, season INT) USING parquet PARTITIONED BY (season) LOCATION '{tmp_path}/t'")
    try:
        plan = spark.sql("EXPLAIN INSERT INTO by_season SELECT id, CAST(id % 3 AS INT) FROM range(9)").first()[0]
        assert "Insert" in plan and "Sort" not in plan
    finally:
        spark.sql("DROP TABLE by_season")
