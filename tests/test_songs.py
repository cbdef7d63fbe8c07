"""Song year network: held-out accuracy against the training-mean predictor."""

import math

from pyspark.sql import functions as F

from tessera.plans import songs


def test_network_beats_mean(spark, sf001):
    data = songs.ln_cache(songs.prepared(spark, sf001))
    model = songs.fit_year_network(data, songs.BASE)
    rep = songs.year_report(data, model)
    assert rep["val_rmse"] < rep["mean_rmse"]


def test_history_is_finite(spark, sf001):
    rows = songs.song_training_history(spark, sf001).orderBy("epoch").collect()
    assert [r.epoch for r in rows] == list(range(1, 101))
    assert all(math.isfinite(r.train_loss) and r.train_loss >= 0 for r in rows)
    assert all(math.isfinite(r.val_rmse) and r.val_rmse >= 0 for r in rows)


def test_predictions_number_undated_songs(spark, sf001):
    out = songs.song_year_regression(spark, sf001)
    n = spark.read.parquet(f"{sf001}/songs.parquet").where(F.col("year").isNull()).count()
    ids = sorted(r.Id for r in out.collect())
    assert ids == list(range(1, n + 1))
