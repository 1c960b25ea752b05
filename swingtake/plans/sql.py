"""Reference SQL (DuckDB dialect) for the jobs, over views named like the tables.

These statements state what the Spark jobs compute in plain SQL; the tests
run both on small tables and compare.  The shared pieces below are common
table expressions that later statements build on.
"""

SWING_LABELS_SQL = ("'swinging_strike', 'swinging_strike_blocked', 'foul', 'foul_tip', "
                    "'hit_into_play', 'hit_into_play_score'")

BOUNDED_CTE = """
bounded AS (
  SELECT * FROM pitches
  WHERE release_speed BETWEEN 60 AND 110 AND NOT isnan(release_speed)
    AND release_spin_rate BETWEEN 1500 AND 4000 AND NOT isnan(release_spin_rate)
    AND plate_x BETWEEN -2.5 AND 2.5 AND NOT isnan(plate_x)
    AND plate_z BETWEEN 0 AND 6.5 AND NOT isnan(plate_z)
)"""


def _median_fill_cte(source: str, name: str) -> str:
    cols = ["release_speed", "release_spin_rate", "release_extension", "plate_x", "plate_z"]
    meds = ",\n    ".join(
        f"median(CASE WHEN NOT isnan({c}) THEN {c} END) AS m_{c}" for c in cols)
    repl = ",\n    ".join(
        f"CASE WHEN s.pitch_type IS NULL THEN NULL ELSE "
        f"coalesce(CASE WHEN isnan(s.{c}) THEN NULL ELSE s.{c} END, m.m_{c}) END AS {c}"
        for c in cols)
    return f"""
{name}_medians AS (
  SELECT pitch_type,
    {meds}
  FROM {source} WHERE pitch_type IS NOT NULL GROUP BY pitch_type
),
{name} AS (
  SELECT s.* REPLACE (
    {repl})
  FROM {source} s LEFT JOIN {name}_medians m ON s.pitch_type = m.pitch_type
)"""


IMPUTED_CTE = _median_fill_cte("bounded", "imputed")
RAW_IMPUTED_CTE = _median_fill_cte("pitches", "raw_imputed")

CLEANED_CTE = BOUNDED_CTE + "," + IMPUTED_CTE + """,
cleaned AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_pk, at_bat_number, pitch_number
                                 ORDER BY src_order) AS rn
    FROM imputed) WHERE rn = 1
)"""

STATE_DELTA_CTE = """
re_states AS (
  SELECT base_state || '_' || CAST(outs AS VARCHAR) AS state, run_exp FROM run_expectancy
),
dedup_raw AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_pk, at_bat_number, pitch_number
                                 ORDER BY src_order) AS rn FROM pitches) WHERE rn = 1
),
raw_states AS (
  SELECT src_order, game_pk, at_bat_number, pitch_number,
    (CASE WHEN on_1b IS NOT NULL AND on_1b <> 0 THEN '1' ELSE '0' END) ||
    (CASE WHEN on_2b IS NOT NULL AND on_2b <> 0 THEN '1' ELSE '0' END) ||
    (CASE WHEN on_3b IS NOT NULL AND on_3b <> 0 THEN '1' ELSE '0' END) || '_' ||
    CAST(outs_when_up AS VARCHAR) AS pre_state,
    lead((CASE WHEN on_1b IS NOT NULL AND on_1b <> 0 THEN '1' ELSE '0' END) ||
    (CASE WHEN on_2b IS NOT NULL AND on_2b <> 0 THEN '1' ELSE '0' END) ||
    (CASE WHEN on_3b IS NOT NULL AND on_3b <> 0 THEN '1' ELSE '0' END) || '_' ||
    CAST(outs_when_up AS VARCHAR)) OVER (PARTITION BY game_pk, inning, inning_topbot
                                         ORDER BY at_bat_number, pitch_number) AS post_state
  FROM dedup_raw
),
state_deltas AS (
  SELECT r.src_order, r.game_pk, r.at_bat_number, r.pitch_number, r.pre_state, r.post_state,
         a.run_exp AS re_pre,
         CASE WHEN r.post_state IS NULL THEN 0.0 ELSE b.run_exp END AS re_post,
         (CASE WHEN r.post_state IS NULL THEN 0.0 ELSE b.run_exp END) - a.run_exp AS delta_re
  FROM raw_states r
  LEFT JOIN re_states a ON r.pre_state = a.state
  LEFT JOIN re_states b ON r.post_state = b.state
)"""

VALUED_CTE = CLEANED_CTE + "," + STATE_DELTA_CTE + """,
valued AS (
  SELECT c.*,
    CASE WHEN (SELECT count(delta_run_exp) FROM cleaned) > 0 THEN c.delta_run_exp
         ELSE d.delta_re END AS delta_re,
    CASE WHEN (SELECT count(delta_run_exp) FROM cleaned) > 0 THEN 'feed'
         ELSE 'states' END AS source
  FROM cleaned c LEFT JOIN state_deltas d
    ON c.game_pk = d.game_pk AND c.at_bat_number = d.at_bat_number
   AND c.pitch_number = d.pitch_number
)"""

KEPT_CTE = VALUED_CTE + f""",
kept AS (
  SELECT *, CASE WHEN description IN ({SWING_LABELS_SQL}) THEN 1 ELSE 0 END AS is_swing,
    CAST(floor(plate_x / 0.3) AS INTEGER) AS g_x,
    CAST(floor(plate_z / 0.3) AS INTEGER) AS g_z
  FROM valued
  WHERE plate_x IS NOT NULL AND plate_z IS NOT NULL AND NOT isnan(plate_x) AND NOT isnan(plate_z)
),
buckets AS (
  SELECT g_x, g_z, pitch_type, balls, strikes,
    count(*) AS n_rows,
    count(CASE WHEN is_swing = 1 THEN delta_re END) AS n_swing,
    count(CASE WHEN is_swing = 0 THEN delta_re END) AS n_take,
    CASE WHEN count(CASE WHEN is_swing = 1 THEN delta_re END) >= 30
         THEN avg(CASE WHEN is_swing = 1 THEN delta_re END) END AS ev_swing,
    CASE WHEN count(CASE WHEN is_swing = 0 THEN delta_re END) >= 30
         THEN avg(CASE WHEN is_swing = 0 THEN delta_re END) END AS ev_take
  FROM kept
  WHERE g_x IS NOT NULL AND g_z IS NOT NULL AND pitch_type IS NOT NULL
    AND balls IS NOT NULL AND strikes IS NOT NULL
  GROUP BY g_x, g_z, pitch_type, balls, strikes
),
fallback AS (
  SELECT
    sum(CASE WHEN ev_swing IS NOT NULL THEN n_rows * ev_swing END)
      / sum(CASE WHEN ev_swing IS NOT NULL THEN n_rows END) AS fallback_swing,
    sum(CASE WHEN ev_take IS NOT NULL THEN n_rows * ev_take END)
      / sum(CASE WHEN ev_take IS NOT NULL THEN n_rows END) AS fallback_take,
    count(ev_swing) AS n_swing_buckets,
    count(ev_take) AS n_take_buckets
  FROM buckets
),
pitch_evs AS (
  SELECT k.src_order, k.game_pk, k.at_bat_number, k.pitch_number, k.is_swing,
    coalesce(b.ev_swing, f.fallback_swing) AS ev_swing,
    coalesce(b.ev_take, f.fallback_take) AS ev_take,
    b.ev_swing IS NOT NULL AS swing_own,
    b.ev_take IS NOT NULL AS take_own
  FROM kept k
  LEFT JOIN buckets b ON k.g_x = b.g_x AND k.g_z = b.g_z AND k.pitch_type = b.pitch_type
    AND k.balls = b.balls AND k.strikes = b.strikes
  CROSS JOIN fallback f
),
regret AS (
  SELECT *,
    CASE WHEN is_swing = 1 THEN ev_swing ELSE ev_take END AS chosen_ev,
    CASE WHEN ev_swing IS NOT NULL AND ev_take IS NOT NULL
         THEN greatest(ev_swing, ev_take) END AS best_ev
  FROM pitch_evs
),
features AS (
  SELECT k.src_order, k.game_pk, k.at_bat_number, k.pitch_number, k.pitch_type, k.batter,
    k.pitcher, k.stand, k.p_throws, k.release_speed, k.release_spin_rate,
    k.release_extension, k.plate_x, k.plate_z, k.balls, k.strikes, k.outs_when_up,
    k.on_1b, k.on_2b, k.on_3b, k.inning, k.inning_topbot, k.is_swing,
    r.chosen_ev - r.best_ev AS decision_delta
  FROM kept k JOIN regret r ON k.src_order = r.src_order
)"""

SCORED_CTE = KEPT_CTE + """,
scored AS (
  SELECT *, 100.0 * decision_delta AS pred FROM features
),
league AS (SELECT avg(pred) AS league_mean FROM scored),
centred AS (
  SELECT s.*, l.league_mean,
    round_even((s.pred - l.league_mean) * 100, 0) / 100 AS score
  FROM scored s CROSS JOIN league l
),
names AS (
  SELECT key_mlbam, name_first || ' ' || name_last AS batter_name FROM players
),
batter_means AS (
  SELECT c.batter, n.batter_name, count(*) AS n_pitches,
    CAST(sum(CAST(round_even(c.score * 100, 0) AS BIGINT)) AS DOUBLE)
      / count(c.score) / 100 AS decision_adv_per100
  FROM centred c LEFT JOIN names n ON c.batter = n.key_mlbam
  GROUP BY c.batter, n.batter_name
  HAVING count(c.score) > 0 AND n.batter_name IS NOT NULL
),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY decision_adv_per100 DESC, batter) AS INTEGER) AS rank,
    batter, batter_name, decision_adv_per100
  FROM batter_means WHERE n_pitches >= 1000
)"""
