"""Feature, formula and signal jobs over the aligned table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import sqltext as Q
from tidemark.operators import align as A
from tidemark.operators import aspects as AS
from tidemark.operators import direction as D
from tidemark.operators import features as FE
from tidemark.operators import formulas as FO
from tidemark.operators import observations as O
from tidemark.operators import regimes as RG
from tidemark.operators import rules as RU
from tidemark.operators import signals as S
from tidemark.plans import common as C
from tidemark.plans.catalog import merge_bars_current
from tidemark.session import materialize, scratch_path
from tidemark.sources import uploads as U
from tidemark.tables import Tables

DEFAULT_TARGET = "market_idxa_close"
HOLDOUT_FROM = dt.datetime(2025, 10, 31)


def _retrograde_sql() -> str:
    from tidemark.plans.ingest import INGEST_EPHEMERIS_SQL
    return (
        "WITH p AS (" + INGEST_EPHEMERIS_SQL + "), "
        "h AS (SELECT body_id, ts, x, y FROM p JOIN (" + Q.load_times() + ") lt USING (load_id) "
        "QUALIFY row_number() OVER (PARTITION BY body_id, ts "
        "ORDER BY load_time DESC NULLS LAST, CAST(load_id AS VARCHAR) DESC) = 1), "
        "g AS (SELECT body_id, ts, CASE WHEN degrees(atan2(y, x)) = -180 THEN 180 "
        "ELSE degrees(atan2(y, x)) END AS longitude FROM h), "
        "d AS (SELECT *, lag(ts) OVER w AS pt, longitude - lag(longitude) OVER w AS dl FROM g "
        "WINDOW w AS (PARTITION BY body_id ORDER BY ts)) "
        "SELECT body_id, ts, longitude, "
        "CASE WHEN pt = ts - INTERVAL 1 HOUR THEN dl - 360 * ceil((dl - 180) / 360) END AS change, "
        "CASE WHEN pt = ts - INTERVAL 1 HOUR THEN dl - 360 * ceil((dl - 180) / 360) < 0 END AS retrograde "
        "FROM d")


# Reference SQL: apparent longitude and its hourly change from parsed positions.
RETROGRADE_PERIODS_SQL = _retrograde_sql()


def feature_matrix(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET,
                   as_of: dt.datetime = C.DEFAULT_AS_OF) -> DataFrame:
    """Formula-search matrix: target hours, every driver, gaps filled."""
    al, _, _ = C.aligned(spark, data_dir, as_of)
    return FE.feature_matrix(al, target)


def score_formulas(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Best linear fit and error of every small candidate term."""
    m = feature_matrix(spark, data_dir, target)
    return FO.score_terms(FO.term_rows(m)).select("term", "complexity", "slope", "intercept", "loss")


def _front(spark, data_dir, target):
    m = materialize(feature_matrix(spark, data_dir, target))
    return FO.pareto_front(FO.score_terms(FO.term_rows(m))), m


def pareto_formulas(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Accuracy-simplicity front with a score per step and the overall pick."""
    front, _ = _front(spark, data_dir, target)
    return front.select("complexity", "term", "loss", "score", "is_best", "equation")


def export_rules(front: DataFrame, path: str) -> str:
    """Write the front as ``complexity, loss, equation, score`` JSON records."""
    front.select("complexity", "loss", "equation", "score").coalesce(1).write.mode("overwrite") \
        .option("ignoreNullFields", False).json(path)
    return path


def predict_formula(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Actual and predicted target per matrix hour, for the chosen formula."""
    front, m = _front(spark, data_dir, target)
    return FO.predict(front.where("is_best"), m)


def r2_score(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """In-sample coefficient of determination of the chosen formula."""
    return FO.r2_score(predict_formula(spark, data_dir, target))


def model_features(spark: SparkSession, data_dir: str, as_of: dt.datetime = C.DEFAULT_AS_OF) -> DataFrame:
    """Lag, return, z-score and moving average per aligned series and hour."""
    al, _, _ = C.aligned(spark, data_dir, as_of)
    return FE.model_features(al)


def interpolate_gaps(spark: SparkSession, data_dir: str, as_of: dt.datetime = C.DEFAULT_AS_OF) -> DataFrame:
    """Inner gaps of driver series filled linearly in time."""
    al, _, _ = C.aligned(spark, data_dir, as_of)
    return FE.interpolate_gaps(al)


def network_records(uploads: DataFrame) -> DataFrame:
    """``ts, device, z, modified, seq`` from network uploads (each record)."""
    recs = U.file_records(U.read_upload_files(uploads.where(F.col("source") == "gcp")))
    names = F.transform("columns", lambda c: U.metric_name(c))

    def field(name):
        pos = F.array_position(names, name)
        ok = (pos > 0) & F.try_element_at(F.col("metrics"), pos.cast("int"))
        txt = F.try_element_at(F.col("vals"), pos.cast("int"))
        return F.when(ok & ~F.lower(F.trim(txt)).eqNullSafe("nan"), F.trim(txt).try_cast("double"))
    return recs.select("ts", field("egg_id").alias("device"), field("z_score").alias("z"),
                       "modified", "seq")


def network_z(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stouffer Z, maximum Z and variance across devices per reading time."""
    return S.network_z(network_records(Tables(spark, data_dir).uploads))


def threshold_signals(spark: SparkSession, data_dir: str, as_of: dt.datetime = C.DEFAULT_AS_OF) -> DataFrame:
    """Kp band and alarm flags per spine hour."""
    al, start, end = C.aligned(spark, data_dir, as_of)
    return S.threshold_signals(spark, al, network_z(spark, data_dir), start, end)


def sax_words(spark: SparkSession, data_dir: str, window: int = 24, segments: int = 4,
              alphabet: int = 4, as_of: dt.datetime = C.DEFAULT_AS_OF) -> DataFrame:
    """Symbolic words of every full window of every aligned series."""
    al, _, _ = C.aligned(spark, data_dir, as_of)
    return S.sax_words(al, window, segments, alphabet)


def _target_frame(spark, al, start, end, target):
    return A.time_spine(spark, start, end).join(
        S.series_values(al, target, "v"), "ts", "left")


def match_rules(spark: SparkSession, data_dir: str, as_of: dt.datetime = C.DEFAULT_AS_OF) -> DataFrame:
    """Rule action per hour from the packed last four Kp tokens."""
    al, start, end = C.aligned(spark, data_dir, as_of)
    tokens = S.kp_tokens(spark, al, start, end)
    return S.match_rules(tokens, Tables(spark, data_dir).trade_rules, start)


def mine_trade_rules(spark: SparkSession, data_dir: str, split: dt.datetime = dt.datetime(2025, 10, 16),
                     rules_dir: str | None = None) -> DataFrame:
    """Driver patterns that came before rises or falls of each market, and whether that held after ``split``.

    The rules are stored in ``rules_dir``, a new folder, where ``saved_rules`` finds them by their tokens.
    """
    path = rules_dir or scratch_path(spark, "rules")
    RU.save_rules(RU.mine_rules(C.aligned_history(spark, data_dir), split), path)
    return RU.saved_rules(spark, path)


def backtrace_tokens(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET,
                     as_of: dt.datetime = C.DEFAULT_AS_OF) -> DataFrame:
    """Support and lift of tokens preceding large moves of the target."""
    al, start, end = C.aligned(spark, data_dir, as_of)
    tokens = S.kp_tokens(spark, al, start, end)
    return S.backtrace_tokens(tokens, _target_frame(spark, al, start, end, target))


def evaluate_signals(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET,
                     horizon: int = 24, split_at: dt.datetime = HOLDOUT_FROM,
                     as_of: dt.datetime = C.DEFAULT_AS_OF) -> DataFrame:
    """Forward return and hit rate with and without each alarm flag."""
    al, start, end = C.aligned(spark, data_dir, as_of)
    flags = S.threshold_signals(spark, al, network_z(spark, data_dir), start, end)
    return S.evaluate_signals(flags, _target_frame(spark, al, start, end, target), split_at, horizon)


def retrograde_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours of apparent backward motion per body from ephemeris positions."""
    hist = C.history(spark, data_dir).where(
        (F.col("source") == "planetary") & F.col("metric").isin("x", "y"))
    xy = hist.groupBy(F.col("entity").alias("body_id"), "ts").agg(
        F.max(F.when(F.col("metric") == "x", F.col("value"))).alias("x"),
        F.max(F.when(F.col("metric") == "y", F.col("value"))).alias("y"))
    xy = xy.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    return S.retrograde(xy)


def discover_formulas(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET,
                      steps: int = 3) -> DataFrame:
    """Formulas of up to ``steps`` terms over the drivers that reproduce the
    target, reported as the accuracy-simplicity front of everything scored."""
    m = materialize(feature_matrix(spark, data_dir, target))
    front = FO.pareto_front(FO.discover(m, steps))
    return front.select("complexity", "term", "loss", "score", "is_best", "equation")


def state_tokens(spark: SparkSession, data_dir: str, k: int = 256,
                 as_of: dt.datetime = C.DEFAULT_AS_OF) -> DataFrame:
    """One of ``k`` codebook tokens per spine hour from all aligned series."""
    al, _, _ = C.aligned(spark, data_dir, as_of)
    return RG.state_tokens(al, k)


def similar_regimes(spark: SparkSession, data_dir: str, queries: int | None = None, k: int = 5,
                    as_of: dt.datetime = C.DEFAULT_AS_OF) -> DataFrame:
    """Nearest earlier regimes of every regime of each series by compression distance."""
    al, _, _ = C.aligned(spark, data_dir, as_of)
    return RG.similar_regimes(S.sax_words(al), queries, k)


def predict_direction(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET, split: dt.datetime = HOLDOUT_FROM,
                      hours: int = 24, model_dir: str | None = None) -> DataFrame:
    """Whether a market rises over the next hours, predicted by a model of the time before ``split``.

    The model stays in ``model_dir``, ready to be applied again, beside its hit rate (``hit_rate``).
    """
    path = model_dir or scratch_path(spark, "direction")
    al = C.aligned_history(spark, data_dir)
    D.fit_direction(al, target, split, path, hours)
    judged = materialize(D.apply_direction(spark, al, path).join(D.outcomes(al, target, hours), "ts").where(F.col("ts") >= split)
                         .select("ts", "up", "probability", "predicted"))
    D.hit_rate(judged, path).write.json(f"{path}/hit_rate")
    return judged


def aspect_trends(spark: SparkSession, data_dir: str, orb: float = AS.ORB) -> DataFrame:
    """How often each market rises on days when two bodies form an aspect."""
    t = Tables(spark, data_dir)
    moves = materialize(AS.daily_moves(merge_bars_current(spark, data_dir)))
    last_day = moves.agg(F.max("day")).first()[0]
    obs = O.planetary_observations(t.ephemeris.join(t.bodies.select("body_id"), "body_id", "left_semi"))
    found = O.history_observations(obs.where(F.col("metric").isin("x", "y", "z")), t.loads)
    positions = AS.daily_positions(found.withColumnRenamed("entity", "body"), last_day)
    return AS.aspect_trends(AS.aspect_days(materialize(positions), orb), moves, t.bodies)
