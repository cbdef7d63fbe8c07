"""Document quality from text evidence and the record of its site."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from tessera.llm.priors import with_group_rates
from tessera.llm.texts import saved

FIT_ROWS = 20_000
FEATURES = 1 << 16


def text_features(text: Column) -> Column:
    """Distinct lower-case words of a text, and words that name its shape.

    The shape is the share of capitals, of marks and digits, and of repeated
    words, each as one of a few steps.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    length = F.greatest(F.length(text), F.lit(1))

    def step(name: str, share: Column) -> Column:
        return F.concat(F.lit(f"{name} "), F.floor(share * 16).cast("string"))

    capitals = F.length(F.regexp_replace(text, r"\P{Lu}+", ""))
    marks = F.length(F.regexp_replace(text, r"[\p{L}\s]+", ""))
    distinct = F.array_distinct(words)
    return F.concat(distinct, F.array(
        step("capitals", capitals / length), step("marks", marks / length),
        step("distinct", F.size(distinct) / F.size(words)),
        F.concat(F.lit("size "), F.floor(F.log2(length)).cast("string"))))


def document_quality(docs: DataFrame, labels: DataFrame, good: str = "quality", bad: str = "toxic",
                     levels: Sequence[str] = ("source", "lang"), strength: float = 50.0,
                     fit_rows: int = FIT_ROWS) -> DataFrame:
    """Probability that each document is good and that it is bad, and whether to keep it.

    ``docs`` has doc_id, text and the columns ``levels``, from host to path.
    ``labels`` has doc_id and 0/1 columns ``good`` and ``bad``. A logistic
    model per label is fitted on the texts of at most ``fit_rows`` labelled
    documents, drawn by a hash of doc_id. All documents are then scored, and
    their scores averaged per host and path, sparse groups being drawn towards
    the level above with the weight of ``strength`` documents. The odds of a
    document are those of its text times those of its path against the whole.

    Returns doc_id, ``good``, ``bad`` (probabilities) and kept (good at least
    0.5 and bad under 0.5). A null text counts as empty. A label that has one
    value only, or none, gives every document the same odds. Repeated rows are
    scored alike; null groups are groups of their own.
    """
    used = docs.select("doc_id", *levels, text_features(F.col("text").cast("string")).alias("_words"))
    known = labels.select("doc_id", F.col(good).cast("double").alias("_good"), F.col(bad).cast("double").alias("_bad"))
    share = fit_rows / max(known.count(), 1)
    drawn = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))).limit(fit_rows)
    hashed = HashingTF(numFeatures=FEATURES, binary=True, inputCol="_words", outputCol="_features")
    sample = saved(hashed.transform(used.join(drawn, "doc_id")).select("_features", "_good", "_bad"), "labelled")
    stages, odds = [hashed], []
    for target in ("_good", "_bad"):
        rows = sample.filter(F.col(target).isin(0, 1))
        ends = rows.agg(F.min(target), F.max(target)).first()
        if ends[0] == ends[1]:
            odds.append(F.lit(0.5 if ends[0] is None else 0.01 + 0.98 * ends[0]))
            continue
        stages.append(LogisticRegression(featuresCol="_features", labelCol=target, regParam=0.002, maxIter=60,
                                         standardization=False, predictionCol=f"{target}_class",
                                         rawPredictionCol=f"{target}_raw", probabilityCol=f"{target}_p").fit(rows))
        odds.append(vector_to_array(f"{target}_p")[1])
    scored = Pipeline(stages=stages).fit(sample.limit(0)).transform(used)
    scored = saved(scored.select("doc_id", *levels, F.array(*odds).alias("_text")), "scores")
    rated = with_group_rates(with_group_rates(scored, "_text", levels, strength, "_path"), "_text", [], 0, "_all")

    def logit(p: Column) -> Column:
        p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
        return F.log(p / (1 - p))

    good_odds, bad_odds = (logit(F.col("_text")[i]) + logit(F.col("_path")[i]) - logit(F.col("_all")[i])
                           for i in (0, 1))
    return (rated.select("doc_id", (1 / (1 + F.exp(-good_odds))).alias(good), (1 / (1 + F.exp(-bad_odds))).alias(bad))
            .withColumn("kept", (F.col(good) >= 0.5) & (F.col(bad) < 0.5)))
