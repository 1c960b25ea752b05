"""Model jobs: preprocessing views, grouped validation, training, scoring, explanation.

The model of a data folder is fitted once per feature table and settings,
saved under the shared work folder, and loaded by every job that scores or
explains; so are the cross-validation results.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swingtake.operators import explain as ex
from swingtake.operators import model as mdl
from swingtake.operators import reports as rep
from swingtake.operators.folds import assign_folds
from swingtake.operators.ordering import positions
from swingtake.operators.small import bounded_broadcast
from swingtake.plans.chain import DecisionChain
from swingtake.plans.report_jobs import default_lookup_name, publish_boards
from swingtake.plans.sql import KEPT_CTE
from swingtake.plans.stages import StageStore, derive_token
from swingtake.session import work_root

log = logging.getLogger("swingtake")

EXPLAIN_SAMPLE_ROWS = 10_000
N_FOLDS = 5


class ModelChain:
    """The decision model of one data folder, fitted once and reused."""

    def __init__(self, spark: SparkSession, data_dir: str,
                 settings: mdl.BoostSettings | None = None, n_folds: int = N_FOLDS):
        self.spark = spark
        self.chain = DecisionChain(spark, data_dir)
        self.settings = settings or mdl.BoostSettings()
        self.n_folds = n_folds
        self.store = StageStore(spark, "models")
        self.token = derive_token(self.chain._token("features"), asdict(self.settings), n_folds)

    def features(self) -> DataFrame:
        return self.chain.features()

    def scores(self) -> DataFrame:
        """Every feature row with the model's ``pred``, scored once and stored."""
        keep = ("src_order", "batter", "balls", "strikes")
        return self.store.ensure("scores", self.token, lambda: mdl.predict(
            self.model(), self.features(), keep=keep))[0]

    def players(self) -> DataFrame:
        return self.chain.players()

    def model_path(self) -> str:
        def write(path: str) -> int:
            features = self.features()
            model = mdl.fit_model(features, self.settings)
            model.write().save(path)
            return features.count()
        path, reused = self.store.ensure_artifact("model", self.token, write)
        log.info("decision model at %s (%s)", path, "reused" if reused else "fitted")
        return path

    def model(self) -> PipelineModel:
        return PipelineModel.load(self.model_path())

    def folds(self) -> DataFrame:
        return assign_folds(self.features(), "batter", self.n_folds)

    def _fold_result(self, tagged: DataFrame, fold: int) -> tuple[int, int, int, float]:
        """Fit on all other folds and measure the error on ``fold``."""
        model = mdl.fit_model(tagged.where(F.col("fold") != fold), self.settings)
        scored = mdl.predict(model, tagged.where(F.col("fold") == fold), keep=("batter", "decision_delta"))
        r = scored.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("batter").alias("b"),
                       F.avg(F.abs(F.col("pred") - F.col("decision_delta"))).alias("mae")).first()
        log.info("fold %d: %d rows, mae %s", fold, r["n"], r["mae"])
        return fold, r["n"], r["b"], r["mae"]

    def fold_results(self) -> DataFrame:
        """Per fold: rows and batters held out, and the held-out mean absolute error."""
        def write(path: str) -> int:
            features = self.features()
            mdl.check_labels(features)
            folds = bounded_broadcast(self.folds().select("batter", "fold"))
            tagged = features.join(folds, "batter", "inner").persist()
            try:
                # Folds are independent; their many small jobs fill the cluster side by side.
                tasks = [inheritable_thread_target(self.spark)(partial(self._fold_result, tagged, f))
                         for f in range(self.n_folds)]
                with ThreadPoolExecutor(self.n_folds) as pool:
                    rows = [done.result() for done in [pool.submit(task) for task in tasks]]
            finally:
                tagged.unpersist()
            out = self.spark.createDataFrame(rows, "fold int, n_test long, n_batters long, mae double")
            out.coalesce(1).write.parquet(path)
            return len(rows)
        path, _ = self.store.ensure_artifact("cv", self.token, write)
        return self.spark.read.parquet(path)


def _missing_as_nan(attributions: DataFrame, sample: DataFrame) -> DataFrame:
    """Show the value of a missing numeric input as NaN, as the design matrix does.

    The trees see such an input at its mean; ``sample`` holds the explained rows.
    """
    missing = sample.select("src_order", F.explode(F.array_compact(F.array(*[
        F.when(F.col(c).isNull(), F.lit(f"num__{c}")) for c in mdl.NUMERIC_INPUTS]))).alias("feature"),
        F.lit(True).alias("missing"))
    shown = F.when(F.col("missing"), F.lit(float("nan"))).otherwise(F.col("feature_value"))
    return (attributions.join(bounded_broadcast(missing), ["src_order", "feature"], "left")
            .withColumn("feature_value", shown).select(attributions.columns))


def _chain(spark: SparkSession, data_dir: str, settings: mdl.BoostSettings | None = None) -> ModelChain:
    return ModelChain(spark, data_dir, settings)


def _model_pred(mc: ModelChain, keep=("src_order", "batter", "balls", "strikes")) -> DataFrame:
    """The stored scores of every feature row, with the columns in ``keep``."""
    return mc.scores().select(*keep, "pred")


# Preprocessing views ---------------------------------------------------------------

def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight numeric inputs centred and divided by their population deviation."""
    f = DecisionChain(spark, data_dir).features()
    prep = mdl.fit_preprocessing(f, categorical=())
    return mdl.scaled_columns(f, prep).select(
        "src_order", *[f"num__{c}" for c in mdl.NUMERIC_INPUTS])


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot of each feature row's pitch type and handedness, long form."""
    f = DecisionChain(spark, data_dir).features()
    prep = mdl.fit_preprocessing(f, numeric=())
    parts = []
    for c, values in prep.categories.items():
        slot = None
        for i, v in enumerate(values):
            cond = F.col(c).isNull() if v is None else F.col(c) == F.lit(v)
            slot = F.when(cond, F.lit(i)) if slot is None else slot.when(cond, F.lit(i))
        names = F.array(*[F.lit(f"cat__{c}_{mdl.NULL_SLOT if v is None else v}") for v in values])
        part = (f.select("src_order", F.lit(c).alias("source_column"), slot.alias("slot"))
                 .where(F.col("slot").isNotNull())
                 .withColumn("slot_name", F.element_at(names, F.col("slot") + 1)))
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("src_order", "source_column", F.col("slot").cast("int"), "slot_name")


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature row's model input vector: scaled numerics then one-hot slots."""
    f = DecisionChain(spark, data_dir).features()
    prep = mdl.fit_preprocessing(f)
    wide = mdl.design_transformer(prep, null_as=None).transform(f)
    return wide.select("src_order", mdl.design_array(wide, prep).alias("features"))


STANDARD_SCALE_SQL = ("WITH " + KEPT_CTE + ", st AS (SELECT avg(release_speed) AS m_release_speed, stddev_pop(release_speed) AS s_release_speed, avg(release_spin_rate) AS m_release_spin_rate, stddev_pop(release_spin_rate) AS s_release_spin_rate, avg(release_extension) AS m_release_extension, stddev_pop(release_extension) AS s_release_extension, avg(plate_x) AS m_plate_x, stddev_pop(plate_x) AS s_plate_x, avg(plate_z) AS m_plate_z, stddev_pop(plate_z) AS s_plate_z, avg(balls) AS m_balls, stddev_pop(balls) AS s_balls, avg(strikes) AS m_strikes, stddev_pop(strikes) AS s_strikes, avg(outs_when_up) AS m_outs_when_up, stddev_pop(outs_when_up) AS s_outs_when_up FROM features) "
                      "SELECT src_order, (CAST(release_speed AS DOUBLE) - m_release_speed) / CASE WHEN s_release_speed IS NULL OR s_release_speed = 0 THEN 1 ELSE s_release_speed END AS num__release_speed, (CAST(release_spin_rate AS DOUBLE) - m_release_spin_rate) / CASE WHEN s_release_spin_rate IS NULL OR s_release_spin_rate = 0 THEN 1 ELSE s_release_spin_rate END AS num__release_spin_rate, (CAST(release_extension AS DOUBLE) - m_release_extension) / CASE WHEN s_release_extension IS NULL OR s_release_extension = 0 THEN 1 ELSE s_release_extension END AS num__release_extension, (CAST(plate_x AS DOUBLE) - m_plate_x) / CASE WHEN s_plate_x IS NULL OR s_plate_x = 0 THEN 1 ELSE s_plate_x END AS num__plate_x, (CAST(plate_z AS DOUBLE) - m_plate_z) / CASE WHEN s_plate_z IS NULL OR s_plate_z = 0 THEN 1 ELSE s_plate_z END AS num__plate_z, (CAST(balls AS DOUBLE) - m_balls) / CASE WHEN s_balls IS NULL OR s_balls = 0 THEN 1 ELSE s_balls END AS num__balls, (CAST(strikes AS DOUBLE) - m_strikes) / CASE WHEN s_strikes IS NULL OR s_strikes = 0 THEN 1 ELSE s_strikes END AS num__strikes, (CAST(outs_when_up AS DOUBLE) - m_outs_when_up) / CASE WHEN s_outs_when_up IS NULL OR s_outs_when_up = 0 THEN 1 ELSE s_outs_when_up END AS num__outs_when_up FROM features CROSS JOIN st")

ONE_HOT_ENCODE_SQL = ("WITH " + KEPT_CTE + ", slots AS (SELECT 'pitch_type' AS source_column, v, CAST(row_number() OVER (ORDER BY v NULLS LAST) - 1 AS INTEGER) AS slot FROM (SELECT DISTINCT pitch_type AS v FROM features) UNION ALL SELECT 'stand' AS source_column, v, CAST(row_number() OVER (ORDER BY v NULLS LAST) - 1 AS INTEGER) AS slot FROM (SELECT DISTINCT stand AS v FROM features) UNION ALL SELECT 'p_throws' AS source_column, v, CAST(row_number() OVER (ORDER BY v NULLS LAST) - 1 AS INTEGER) AS slot FROM (SELECT DISTINCT p_throws AS v FROM features)) SELECT f.src_order, s.source_column, s.slot, 'cat__' || s.source_column || '_' || coalesce(s.v, 'nan') AS slot_name FROM features f JOIN slots s ON s.source_column = 'pitch_type' AND f.pitch_type IS NOT DISTINCT FROM s.v UNION ALL SELECT f.src_order, s.source_column, s.slot, 'cat__' || s.source_column || '_' || coalesce(s.v, 'nan') AS slot_name FROM features f JOIN slots s ON s.source_column = 'stand' AND f.stand IS NOT DISTINCT FROM s.v UNION ALL SELECT f.src_order, s.source_column, s.slot, 'cat__' || s.source_column || '_' || coalesce(s.v, 'nan') AS slot_name FROM features f JOIN slots s ON s.source_column = 'p_throws' AND f.p_throws IS NOT DISTINCT FROM s.v")

EXPLAIN_SAMPLE_SQL = "WITH " + KEPT_CTE + " SELECT * FROM features ORDER BY src_order LIMIT 10000"


def group_kfold(spark: SparkSession, data_dir: str, k: int = N_FOLDS) -> DataFrame:
    """Batters assigned to ``k`` folds of balanced size, no batter in two folds."""
    return assign_folds(DecisionChain(spark, data_dir).features(), "batter", k)


# Training and validation -------------------------------------------------------------

def train_decision_model(spark: SparkSession, data_dir: str,
                         settings: mdl.BoostSettings | None = None) -> DataFrame:
    """Grouped five-fold validation rows; the model on all rows is fitted and saved."""
    mc = _chain(spark, data_dir, settings)
    folds = mc.fold_results()
    summary = folds.agg(F.avg("mae").alias("m"), F.stddev_pop("mae").alias("s")).first()
    log.info("cross-validated mae %.6f (std %.6f)", summary["m"], summary["s"])
    mc.model_path()
    return folds


def cross_validated_mae(spark: SparkSession, data_dir: str,
                        settings: mdl.BoostSettings | None = None) -> DataFrame:
    """Mean and population standard deviation of the fold errors."""
    folds = _chain(spark, data_dir, settings).fold_results()
    return folds.agg(F.count(F.lit(1)).cast("int").alias("n_folds"),
                     F.avg("mae").alias("mean_mae"),
                     F.stddev_pop("mae").alias("std_mae"))


def batch_score(spark: SparkSession, data_dir: str,
                settings: mdl.BoostSettings | None = None) -> DataFrame:
    """Model prediction for every feature row, per pitch and per 100 pitches."""
    scored = _model_pred(_chain(spark, data_dir, settings), keep=("src_order", "batter"))
    return scored.select("src_order", "batter", "pred", (F.col("pred") * F.lit(100.0)).alias("pred100"))


def model_roundtrip(spark: SparkSession, data_dir: str,
                    settings: mdl.BoostSettings | None = None) -> DataFrame:
    """Predictions of a model as fitted, in memory, and of its saved-and-reloaded copy.

    Both models score the same rows in one pass.
    """
    mc = _chain(spark, data_dir, settings)
    f = mc.features()
    fitted = mdl.fit_model(f, mc.settings)
    path = f"{work_root(spark)}/roundtrip/{mc.token}"
    fitted.write().overwrite().save(path)
    inputs = [*mdl.NUMERIC_INPUTS, *mdl.CATEGORICAL_INPUTS]
    before = mdl.predict(fitted, f, keep=("src_order", *inputs)).withColumnRenamed("pred", "pred_before")
    return (mdl.predict(PipelineModel.load(path), before, keep=("src_order", "pred_before"))
            .withColumnRenamed("pred", "pred_after"))


def backtest_seasons(features: DataFrame, settings: mdl.BoostSettings | None = None) -> list[tuple]:
    """(season, n_train, n_test, mae, baseline_mae) of every season that has an earlier one.

    A model fitted on all earlier seasons of ``features`` (with a ``season``
    column) predicts the season; the baseline predicts the earlier seasons' mean label.
    """
    mdl.check_labels(features)
    label = F.col(mdl.LABEL)
    seasons = features.groupBy("season").agg(F.count(F.lit(1)).alias("n"), F.sum(label).alias("total")).orderBy("season").collect()

    def tested(at: int) -> tuple:
        season, n_train = seasons[at]["season"], sum(r["n"] for r in seasons[:at])
        mean = sum(r["total"] for r in seasons[:at]) / n_train
        model = mdl.fit_model(features.where(F.col("season") < season), settings)
        scored = mdl.predict(model, features.where(F.col("season") == season), keep=(mdl.LABEL,))
        r = scored.agg(F.count(F.lit(1)), F.avg(F.abs(F.col("pred") - label)), F.avg(F.abs(label - F.lit(mean)))).first()
        return season, n_train, *r

    turns = range(1, len(seasons))
    with ThreadPoolExecutor(max(1, len(turns))) as pool:        # the models are independent
        tasks = [inheritable_thread_target(features.sparkSession)(partial(tested, at)) for at in turns]
        return [done.result() for done in [pool.submit(task) for task in tasks]]


def season_backtest(spark: SparkSession, data_dir: str, settings: mdl.BoostSettings | None = None) -> DataFrame:
    """Errors of models that were trained on past seasons only, by season predicted."""
    mc = _chain(spark, data_dir, settings)
    schema = "season int, n_train long, n_test long, mae double, baseline_mae double"

    def write(path: str) -> int:
        features = mc.chain.feature_table().withColumn("season", F.year("game_date")).persist()
        try:
            rows = backtest_seasons(features, mc.settings)
        finally:
            features.unpersist()
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
        return len(rows)

    path, _ = mc.store.ensure_artifact("backtest", mc.token, write)
    return spark.read.schema(schema).parquet(path)


# Model-scored reports -------------------------------------------------------------------

def batter_leaderboard(spark: SparkSession, data_dir: str,
                       settings: mdl.BoostSettings | None = None) -> DataFrame:
    """Top and bottom boards of qualified named batters by model-predicted value."""
    mc = _chain(spark, data_dir, settings)
    scored = rep.with_scores(_model_pred(mc), value="pred")
    return publish_boards(rep.leaderboard(scored, mc.players(), rep.MIN_PITCHES, rep.TOP_N), "model")


def batter_vs_league(spark: SparkSession, data_dir: str, name: str | None = None,
                     settings: mdl.BoostSettings | None = None) -> DataFrame:
    """A named batter's model-predicted per-count value beside the league's."""
    mc = _chain(spark, data_dir, settings)
    name = default_lookup_name(mc.chain) if name is None else name
    named = rep.attach_names(mc.features().select("src_order", "batter"), mc.players())
    batter = rep.resolve_batter(named, name)
    scored = _model_pred(mc).withColumn("pred100", F.col("pred") * F.lit(100.0))
    return rep.batter_vs_league(scored, batter, value="pred100")


def model_vs_observed_scores(spark: SparkSession, data_dir: str,
                             settings: mdl.BoostSettings | None = None) -> DataFrame:
    """Model-predicted and observed decision scores of each qualified named batter."""
    mc = _chain(spark, data_dir, settings)
    players = mc.players()
    model_means = rep.batter_mean_scores(rep.with_scores(_model_pred(mc), value="pred"), players)
    observed = rep.batter_mean_scores(rep.with_scores(mc.features()), players)
    qualified = rep.qualified_batters(mc.features(), rep.MIN_PITCHES).select("batter")
    both = (model_means.select("batter", "batter_name", F.col("decision_adv_per100").alias("model_score"))
            .join(observed.select("batter", F.col("decision_adv_per100").alias("observed_score")),
                  "batter", "inner")
            .join(qualified, "batter", "left_semi")
            .withColumn("gap", F.col("model_score") - F.col("observed_score")))
    ranked = positions(both, [F.col("model_score").desc(), F.col("batter").asc()], name="model_rank")
    ranked = positions(ranked, [F.col("observed_score").desc(), F.col("batter").asc()],
                       name="observed_rank")
    return ranked.select("batter", "batter_name", "model_score", "observed_score", "gap",
                         "model_rank", "observed_rank")


# Explanation ----------------------------------------------------------------------------------

def explain_sample_rows(features: DataFrame, n: int | None = EXPLAIN_SAMPLE_ROWS) -> DataFrame:
    """The ``n`` feature rows that landed first (all rows when ``n`` is None)."""
    if n is None:
        return features
    return features.orderBy("src_order").limit(n)


def explain_sample(spark: SparkSession, data_dir: str, n: int = EXPLAIN_SAMPLE_ROWS) -> DataFrame:
    """The first ``n`` feature rows in landing order."""
    return explain_sample_rows(DecisionChain(spark, data_dir).features(), n)


def gain_importance(spark: SparkSession, data_dir: str,
                    settings: mdl.BoostSettings | None = None) -> DataFrame:
    """Top 20 model inputs by mean split gain."""
    mc = _chain(spark, data_dir, settings)
    path = mc.model_path()
    model = PipelineModel.load(path)
    gains = ex.gain_table(ex.read_tree_nodes(spark, path), mdl.slot_names(model))
    top = gains.where(F.col("gain") > 0).orderBy(F.desc("gain"), F.asc("feature")).limit(20)
    return positions(top, [F.col("gain").desc(), F.col("feature").asc()], name="rank").select(
        "rank", "feature", "gain")


def _attributions(mc: ModelChain, n: int | None = EXPLAIN_SAMPLE_ROWS) -> DataFrame:
    path = mc.model_path()
    model = PipelineModel.load(path)
    names = mdl.slot_names(model)
    nodes = ex.read_tree_nodes(mc.spark, path).toPandas()
    paths = ex.leaf_paths(nodes, len(names))
    sample = explain_sample_rows(mc.features(), n)
    design = model.stages[0].transform(sample.select(
        "src_order", *mdl.NUMERIC_INPUTS, *mdl.CATEGORICAL_INPUTS))
    design = design.select("src_order", F.array(
        *[F.col(c).cast("double") for c in mdl.slot_columns(model)]).alias("x"))
    n_parts = max(1, mc.spark.sparkContext.defaultParallelism)
    return _missing_as_nan(ex.attribution_rows(design.repartition(n_parts), "x", paths, names), sample)


def _stored_attributions(mc: ModelChain) -> DataFrame:
    """The attributions of the sampled rows, computed once per model."""
    return mc.store.ensure("attributions", mc.token, lambda: _attributions(mc))[0]


def feature_attributions(spark: SparkSession, data_dir: str,
                         settings: mdl.BoostSettings | None = None) -> DataFrame:
    """Path-dependent tree Shapley values of the sampled rows, per input slot."""
    return _stored_attributions(_chain(spark, data_dir, settings))


def attribution_summary_of(attr: DataFrame) -> DataFrame:
    """Inputs ranked by mean absolute attribution, with direction and correlation."""
    per = attr.groupBy("feature").agg(
        F.avg(F.abs("attribution")).alias("mean_abs_attribution"),
        F.avg("attribution").alias("mean_attribution"),
        F.stddev_pop("feature_value").alias("_sv"),
        F.stddev_pop("attribution").alias("_sa"),
        F.covar_pop("feature_value", "attribution").alias("_cov"),
    )
    # Pearson correlation; null when either side is constant.
    corr = F.when((F.col("_sv") > 0) & (F.col("_sa") > 0),
                  F.try_divide(F.col("_cov"), F.col("_sv") * F.col("_sa")))
    per = per.select("feature", "mean_abs_attribution", "mean_attribution", corr.alias("value_corr"))
    ranked = positions(per, [F.col("mean_abs_attribution").desc(), F.col("feature").asc()], name="rank")
    return ranked.select("rank", "feature", "mean_abs_attribution", "mean_attribution", "value_corr")


def attribution_summary(spark: SparkSession, data_dir: str,
                        settings: mdl.BoostSettings | None = None) -> DataFrame:
    """Model inputs ranked by mean absolute attribution over the sampled rows."""
    return attribution_summary_of(_stored_attributions(_chain(spark, data_dir, settings)))


def explain_model(spark: SparkSession, data_dir: str,
                  settings: mdl.BoostSettings | None = None) -> DataFrame:
    """The model explained as a whole and row by row, in one table.

    ``measure`` is ``gain`` or ``mean_abs_attribution`` for the rankings of the
    inputs, and ``attribution`` for what an input adds to one row's prediction;
    ``src_order`` names that row.
    """
    whole = F.lit(None).cast("long").alias("src_order")
    gains = gain_importance(spark, data_dir, settings).select(
        F.lit("gain").alias("measure"), whole, "rank", "feature", F.col("gain").alias("value"))
    ranked = attribution_summary(spark, data_dir, settings).select(
        F.lit("mean_abs_attribution").alias("measure"), whole, "rank", "feature",
        F.col("mean_abs_attribution").alias("value"))
    per_row = feature_attributions(spark, data_dir, settings).select(
        F.lit("attribution").alias("measure"), "src_order", F.lit(None).cast("int").alias("rank"),
        "feature", F.col("attribution").alias("value"))
    return gains.unionByName(ranked).unionByName(per_row)
