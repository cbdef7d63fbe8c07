"""Release-year regression over songs with 90 timbre features.

Songs with a year are ordered by ``song_id``; the first floor(0.9 n) train
and the rest validate. Features are min-max scaled with bounds from the
training songs. The network (64 ReLU units, one linear output, weights
started in U(-1, 1)) is trained with mini-batches of 32 on squared error
plus lambda times the sum of squared weights, biases excluded. Undated
songs get predictions truncated to whole years.
"""

from __future__ import annotations

import math
from dataclasses import replace
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import learning as ln
from tessera.operators.netmath import NetConfig
from tessera.operators.relational import value_at_position, with_position
from tessera.sources import read_table, write_predictions
from tessera.session import cut_lineage, scratch_path
from tessera.sources.schemas import SONG_FEATURES

# Weights of the three consecutive scaled features pooled into one input.
POOL_WEIGHTS = (0.056, 0.078, 0.047)

BASE = NetConfig(hidden=((64, "relu"),), output="linear", init="uniform", optimizer="sgd",
                 lr=0.001, l2=0.1, batch=32, epochs=100, seed=42)
TUNED = replace(BASE, epochs=600, lr=0.01, l2=0.0)


def prepared(spark: SparkSession, data_dir: str, pooled: bool = False) -> DataFrame:
    """All songs with ``label`` (year as double), ``part`` (train,
    validation or NULL for undated songs) and the scaled (or pooled)
    ``features`` array."""
    songs = read_table(spark, data_dir, "songs")
    dated = songs.where(F.col("year").isNotNull())
    k = math.floor(Fraction("0.9") * dated.count())
    cut = value_at_position(dated, "song_id", k)
    in_train = F.lit(True) if cut is None else F.col("song_id") < F.lit(cut)
    labelled = songs.withColumn("part", F.when(F.col("year").isNull(), F.lit(None))
                                .when(in_train, F.lit("train")).otherwise(F.lit("validation")))
    lo, hi = ln.minmax_bounds(labelled.where(F.col("part") == "train"), SONG_FEATURES)
    feats = ln.minmax_array(SONG_FEATURES, lo, hi)
    if pooled:
        feats = ln.pool_triples(feats, POOL_WEIGHTS)
    return labelled.select("song_id", F.col("year").cast("double").alias("label"), "part",
                           feats.alias("features"))


def song_minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 90 features of every song scaled to the training range."""
    return prepared(spark, data_dir).select("song_id", "features")


def song_feature_pooling(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scaled features pooled into 30 by weighted consecutive triples."""
    return prepared(spark, data_dir, pooled=True).select("song_id", F.col("features")
                                                         .alias("pooled"))


def fit_year_network(data: DataFrame, cfg: NetConfig, track: bool = False) -> ln.FittedNetwork:
    train = data.where(F.col("part") == "train")
    valid = data.where(F.col("part") == "validation")
    inputs = ln.Inputs(len(data.select("features").first()[0]))
    return ln.fit_network(train, cfg, inputs, "song_id", ["label"], valid=valid, track=track)


def year_report(data: DataFrame, model: ln.FittedNetwork) -> dict:
    """Validation RMSE of the network and of the training-mean predictor."""
    mean = data.where(F.col("part") == "train").agg(F.avg("label")).first()[0]
    valid = data.where(F.col("part") == "validation")
    scored = _predicted(valid, model).join(valid, "song_id")
    row = scored.agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), 2))).alias("rmse"),
                     F.sqrt(F.avg(F.pow(F.lit(mean) - F.col("label"), 2))).alias("base")).first()
    return {"val_rmse": row.rmse, "mean_rmse": row.base}


def _predicted(songs: DataFrame, model: ln.FittedNetwork) -> DataFrame:
    return ln.score_network(songs, model, "song_id").withColumnRenamed("label", "prediction")


def _predict_undated(data: DataFrame, model: ln.FittedNetwork) -> DataFrame:
    undated = data.where(F.col("part").isNull())
    scored = _predicted(undated, model)
    ids = with_position(undated.select("song_id"), ["song_id"], name="Id", start=1)
    return ids.join(scored, "song_id").select(
        "Id", F.col("prediction").cast("int").alias("Predictions"))


def _year_job(spark, data_dir, cfg, pooled, out):
    """Predicts the years of undated songs; writes predictions and validation error under ``out``."""
    out = out or scratch_path(spark, "song_years")
    data = ln_cache(prepared(spark, data_dir, pooled=pooled))
    model = fit_year_network(data, cfg)
    result = cut_lineage(_predict_undated(data, model))
    spark.createDataFrame([year_report(data, model)]).coalesce(1).write.json(f"{out}/report")
    write_predictions(result.orderBy("Id"), f"{out}/predictions")
    return result


def ln_cache(df: DataFrame) -> DataFrame:
    """Prepared features are reused by training and scoring."""
    return cut_lineage(df)


def song_year_regression(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Predicted years of undated songs: 100 epochs, rate 0.001, lambda 0.1."""
    return _year_job(spark, data_dir, BASE, False, out)


def song_year_regression_tuned(spark: SparkSession, data_dir: str,
                               out: str | None = None) -> DataFrame:
    """The same network with 600 epochs, rate 0.01 and no penalty."""
    return _year_job(spark, data_dir, TUNED, False, out)


def song_year_regression_pooled(spark: SparkSession, data_dir: str,
                                out: str | None = None) -> DataFrame:
    """The base network on the 30 pooled features."""
    return _year_job(spark, data_dir, BASE, True, out)


def song_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per epoch: training MSE plus the weight penalty, and validation RMSE."""
    data = ln_cache(prepared(spark, data_dir))
    model = fit_year_network(data, BASE, track=True)
    rows = [(int(h["epoch"]), float(h["train_mse"] + h["penalty"]), float(h["val_rmse"]))
            for h in model.history]
    return spark.createDataFrame(rows, "epoch int, train_loss double, val_rmse double")


def song_network_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every song scored by the trained year network, one forward pass per
    row: ``song_id``, the raw prediction and the whole-year prediction."""
    data = ln_cache(prepared(spark, data_dir))
    model = fit_year_network(data, BASE)
    return _predicted(data, model).select(
        "song_id", "prediction", F.col("prediction").cast("int").alias("year"))


def cross_entropy(spark: SparkSession, data_dir: str, temperature: float = 1.0) -> DataFrame:
    """Mean cross-entropy of decade probabilities against one-hot decades.

    Classes are the decades of the dated training songs. A nearest-centroid
    model gives each validation song the probabilities
    softmax(-||x - centroid||^2 / temperature) over the decade centroids of
    the scaled features (computed by one aggregate and broadcast: one row
    per decade). The loss is the mean over validation songs of
    -sum(onehot * ln p), with p clamped away from 0. One row: songs, classes,
    cross_entropy.
    """
    data = prepared(spark, data_dir).withColumn(
        "decade", (F.floor(F.col("label") / 10) * 10).cast("int"))
    train = data.where(F.col("part") == "train").select(
        "decade", F.posexplode("features").alias("i", "x"))
    cents = (train.groupBy("decade", "i").agg(F.avg("x").alias("m"))
             .groupBy("decade").agg(F.array_sort(F.collect_list(F.struct("i", "m"))).alias("c"))
             .select("decade", F.transform("c", lambda s: s["m"]).alias("centroid")))
    # one centroid per decade: a handful of rows, sent to the tasks as a literal
    centroids = sorted((r.decade, list(r.centroid)) for r in cents.collect())
    n_classes = len(centroids)
    cs = F.array(*[F.struct(F.lit(d).alias("decade"),
                            F.array(*[F.lit(float(x)) for x in c]).alias("centroid"))
                   for d, c in centroids])
    valid = data.where(F.col("part") == "validation").withColumn("cs", cs)

    def dist2(c):
        return F.aggregate(F.zip_with(F.col("features"), c["centroid"], lambda a, b: (a - b) * (a - b)),
                           F.lit(0.0), lambda acc, v: acc + v)
    logits = F.transform("cs", lambda c: F.struct(c["decade"].alias("d"),
                                                  (-dist2(c) / temperature).alias("z")))
    scored = valid.select("decade", logits.alias("z"))
    top = F.array_max(F.transform("z", lambda s: s["z"]))
    lse = top + F.log(F.aggregate(F.transform("z", lambda s: F.exp(s["z"] - top)),
                                  F.lit(0.0), lambda acc, v: acc + v))
    own = F.aggregate(F.filter("z", lambda s: s["d"] == F.col("decade")), F.lit(None).cast("double"),
                      lambda acc, s: s["z"])
    logp = F.greatest(own - lse, F.lit(math.log(1e-15)))
    return scored.agg(F.count(F.lit(1)).alias("songs"),
                      F.lit(n_classes).cast("long").alias("classes"),
                      F.avg(-F.coalesce(logp, F.lit(math.log(1e-15)))).alias("cross_entropy"))


_BOUNDS = ", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in SONG_FEATURES)
_SCALED = [f"CASE WHEN hi_{c} = lo_{c} THEN 0.0 ELSE ({c} - lo_{c}) / (hi_{c} - lo_{c}) END"
           for c in SONG_FEATURES]
_TRAIN_BOUNDS = f"""
WITH d AS (SELECT *, row_number() OVER (ORDER BY song_id) - 1 AS pos, count(*) OVER () AS n
           FROM songs WHERE year IS NOT NULL),
b AS (SELECT {_BOUNDS} FROM d WHERE pos < floor(0.9 * n))
"""

SONG_MINMAX_SCALE_SQL = _TRAIN_BOUNDS + f"SELECT song_id, [{', '.join(_SCALED)}] AS features FROM songs, b"

SONG_FEATURE_POOLING_SQL = _TRAIN_BOUNDS + "SELECT song_id, [" + ", ".join(
    " + ".join(f"{w} * ({_SCALED[3 * j + i]})" for i, w in enumerate(POOL_WEIGHTS))
    for j in range(len(SONG_FEATURES) // 3)) + "] AS pooled FROM songs, b"
