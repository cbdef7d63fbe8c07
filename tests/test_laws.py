"""Laws of jobs whose exact output is left open: held-out accuracy against
the training mean, error identities and k-means fixed points."""

import pytest
from pyspark.sql import functions as F

from tessera.operators import clustering as cl
from tessera.plans import contacts, essays, songs


def _baseline(spark, sf, part):
    ess = spark.read.parquet(f"{sf}/essays.parquet")
    split = essays.ordered_split(essays.scored(ess), "text_id")
    means = split.where("part = 'train'").agg(
        *[F.bround(F.avg(c), 1).alias(f"m_{c}") for c in essays.ESSAY_SCORES]).first()
    rows = split.where(F.col("part") == part).select(
        *essays.ESSAY_SCORES, *[F.lit(means[f"m_{c}"]).alias(f"m_{c}") for c in essays.ESSAY_SCORES])
    return essays.error_table(rows, {c: (c, f"m_{c}") for c in essays.ESSAY_SCORES}) \
        .where("target = 'mean'").first().mse


def test_style_features_consistent(spark, sf001):
    for r in essays.essay_style_features(spark, sf001).collect():
        classes = sum(r[f"{c}_count"] for c in ("noun", "adj", "verb", "adv", "adp", "conj",
                                                  "det", "pron", "punct"))
        assert classes <= r.num_words
        assert (r.num_sents == 0) == (r.avg_word_sent is None)


@pytest.mark.parametrize("cfg,pooled", [(songs.TUNED, False), (songs.BASE, True)])
def test_song_variants_beat_mean(spark, sf001, cfg, pooled):
    data = songs.ln_cache(songs.prepared(spark, sf001, pooled=pooled))
    rep = songs.year_report(data, songs.fit_year_network(data, cfg))
    assert rep["val_rmse"] < rep["mean_rmse"]


def test_kmeans_fixed_point(spark, sf001):
    pts = contacts.contact_points(spark, sf001, coloured=False)
    seeds = [c for _, c in cl.seed_centres(pts, 5, 42)]
    centres, rounds, converged = cl.lloyd(pts, seeds, 50)
    if converged:
        new, _ = cl.update_centres(cl.assign_nearest(pts, centres), centres)
        assert new == centres


def test_coreset_kmeans_labels_nearest(spark, sf001):
    rows = contacts.coreset_kmeans(spark, sf001).collect()
    centres = {r.cluster: (r.centre_age, r.centre_balance, r.centre_duration) for r in rows}
    assert 0 < len(centres) <= 5
    pts = {r.id: r.features for r in contacts.contact_points(spark, sf001, coloured=False).collect()}
    order = sorted(centres)
    for r in rows:
        d = [sum((a - b) ** 2 for a, b in zip(pts[r.contact_id], centres[c])) for c in order]
        assert d.index(min(d)) == order.index(r.cluster)
