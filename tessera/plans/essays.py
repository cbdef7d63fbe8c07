"""Jobs over graded essays: text features, splits and baselines.

Scored essays are those with all six scores set. They are numbered by
ascending ``text_id`` and split without shuffling: positions up to
floor(0.8 n) train, up to floor(0.9 n) validation, the rest test.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import round_half_even
from tessera.operators import text as tx
from tessera.operators.relational import with_position
from tessera.sources import read_table
from tessera.sources.schemas import ESSAY_SCORES


def _essays(spark, data_dir):
    return read_table(spark, data_dir, "essays")


def scored(essays: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for c in ESSAY_SCORES:
        cond = cond & F.col(c).isNotNull()
    return essays.where(cond)


def unscored(essays: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for c in ESSAY_SCORES:
        cond = cond & F.col(c).isNull()
    return essays.where(cond)


def ordered_split(df: DataFrame, order: str, cuts: tuple[str, str] = ("0.8", "0.9")) -> DataFrame:
    """Adds ``position`` (0-based in ``order``) and ``part``: train up to
    floor(0.8 n), validation up to floor(0.9 n), test after; ends included."""
    n = df.count()
    train_end = math.floor(Fraction(cuts[0]) * n)
    val_end = math.floor(Fraction(cuts[1]) * n)
    pos = with_position(df, [order], total=n)
    return pos.withColumn("part", F.when(F.col("position") <= train_end, F.lit("train"))
                          .when(F.col("position") <= val_end, F.lit("validation"))
                          .otherwise(F.lit("test")))


def essay_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every essay cut into numbered sentences."""
    return tx.sentence_table(_essays(spark, data_dir), "text_id", "full_text") \
             .select("text_id", F.col("pos").cast("int"), "sentence")


def essay_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every essay cut into numbered word and punctuation tokens."""
    return tx.token_table(_essays(spark, data_dir), "text_id", "full_text") \
             .select("text_id", F.col("pos").cast("int"), "token")


def text_lengths(essays: DataFrame) -> DataFrame:
    """``text_id`` with tokens, sentences and mean tokens per sentence."""
    lengths = tx.length_counts("_tokens", "_sentences")
    staged = essays.select("text_id", tx.tokens("full_text").alias("_tokens"),
                           tx.sentences("full_text").alias("_sentences"))
    return staged.select("text_id", *[v.alias(k) for k, v in lengths.items()])


def essay_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens, sentences and mean tokens per sentence of each essay."""
    return text_lengths(_essays(spark, data_dir))


def essay_word_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine word-class counts per essay, by the lexicon in ``word_tags``."""
    return tx.word_class_counts(_essays(spark, data_dir), "text_id", "full_text", read_table(spark, data_dir, "word_tags"))


def style_columns(essays: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``text_id`` and the twelve style features as columns."""
    return text_lengths(essays).join(tx.word_class_counts(essays, "text_id", "full_text", lexicon), "text_id")


def essay_style_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve style features per essay, as columns."""
    return style_columns(_essays(spark, data_dir), read_table(spark, data_dir, "word_tags"))


def essay_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus vocabulary with document frequency and idf."""
    return tx.fit_vocabulary(_essays(spark, data_dir), "full_text")


def essay_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse, per-essay normalised tf-idf weights."""
    return tx.tfidf(_essays(spark, data_dir), "text_id", "full_text")


def essay_ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored essays with position and part."""
    return ordered_split(scored(_essays(spark, data_dir)), "text_id") \
        .select("text_id", "position", "part")


def error_table(df: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """MSE and RMSE per target over all rows, plus a ``mean`` row averaging
    each over the targets; computed in one aggregate."""
    aggs = [F.avg(F.pow(F.col(y) - F.col(p), 2)).alias(t) for t, (y, p) in pairs.items()]
    wide = df.agg(*aggs, F.count(F.lit(1)).alias("_n"))
    rows = F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).alias("mse"))
                     for t in pairs])
    long = wide.where(F.col("_n") > 0).select(F.explode(rows).alias("r")).select("r.*") \
        .withColumn("rmse", F.sqrt("mse"))
    mean = long.agg(F.lit("mean").alias("target"), F.avg("mse").alias("mse"),
                    F.avg("rmse").alias("rmse")).where(F.col("mse").isNotNull())
    return long.unionByName(mean)


def essay_baseline_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of predicting each score by its rounded training mean."""
    split = ordered_split(scored(_essays(spark, data_dir)), "text_id")
    means = split.where(F.col("part") == "train").agg(
        *[round_half_even(F.avg(c), 1).alias(c) for c in ESSAY_SCORES]).first()
    test = split.where(F.col("part") == "test").select(
        *ESSAY_SCORES, *[F.lit(means[c]).cast("double").alias(f"_mean_{c}") for c in ESSAY_SCORES])
    return error_table(test, {c: (c, f"_mean_{c}") for c in ESSAY_SCORES})


_TOKEN_RE = r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s]"
_SENT_LIST = """list_filter(list_transform(regexp_extract_all(full_text, '[^.!?]*[.!?]+|[^.!?]+'),
  lambda s: regexp_replace(s, '^\\s+|\\s+$', '', 'g')), lambda s: s <> '')"""

ESSAY_TOKENS_SQL = f"""
WITH t AS (SELECT text_id, regexp_extract_all(full_text, '{_TOKEN_RE}') AS toks FROM essays)
SELECT text_id, (u.i - 1)::INTEGER AS pos, toks[u.i] AS token
FROM t, unnest(generate_series(1, len(toks))) AS u(i)
"""

ESSAY_SENTENCES_SQL = f"""
WITH t AS (SELECT text_id, {_SENT_LIST} AS s FROM essays)
SELECT text_id, (u.i - 1)::INTEGER AS pos, s[u.i] AS sentence
FROM t, unnest(generate_series(1, len(s))) AS u(i)
"""

ESSAY_LENGTHS_SQL = f"""
WITH t AS (SELECT text_id, len(regexp_extract_all(full_text, '{_TOKEN_RE}'))::INTEGER AS w,
                  len({_SENT_LIST})::INTEGER AS s FROM essays)
SELECT text_id, w AS num_words, s AS num_sents, CASE WHEN s > 0 THEN w / s END AS avg_word_sent FROM t
"""

_CLASS = """CASE WHEN left(tag, 1) = 'N' THEN 'noun' WHEN left(tag, 1) = 'J' THEN 'adj'
  WHEN left(tag, 1) = 'V' THEN 'verb' WHEN left(tag, 1) = 'R' THEN 'adv' WHEN tag = 'IN' THEN 'adp'
  WHEN tag = 'CC' THEN 'conj' WHEN tag = 'DT' THEN 'det' WHEN tag IN ('PRP', 'PRP$') THEN 'pron'
  WHEN tag = '.' THEN 'punct' END"""
_COUNTS = ", ".join(f"count(*) FILTER (class = '{c}')::INTEGER AS {c}_count" for c in tx.WORD_CLASSES)

ESSAY_WORD_CLASSES_SQL = f"""
WITH tokens AS (SELECT text_id, lower(unnest(regexp_extract_all(full_text, '{_TOKEN_RE}'))) AS word FROM essays),
lexicon AS (SELECT word, {_CLASS} AS class FROM word_tags),
endings AS (SELECT ending, class FROM (
    SELECT DISTINCT word, class, right(word, n::INTEGER) AS ending FROM lexicon, range(1, {tx.LONGEST_ENDING + 1}) AS r(n)
    WHERE class IS NOT NULL AND regexp_matches(word, '^\\p{{L}}'))
  GROUP BY ending, class QUALIFY row_number() OVER (PARTITION BY ending ORDER BY count(*) DESC, class) = 1
    AND sum(count(*)) OVER (PARTITION BY ending) >= {tx.ENDING_WORDS}),
new AS (SELECT DISTINCT word FROM tokens WHERE regexp_matches(word, '^\\p{{L}}') AND word NOT IN (SELECT word FROM lexicon)),
guessed AS (SELECT new.word, coalesce(arg_max(class, length(ending)), 'noun') AS class
  FROM new LEFT JOIN endings ON ends_with(new.word, ending) GROUP BY new.word),
classes AS (SELECT * FROM lexicon UNION ALL SELECT * FROM guessed)
SELECT essays.text_id, {_COUNTS}
FROM essays LEFT JOIN tokens USING (text_id) LEFT JOIN classes USING (word) GROUP BY essays.text_id
"""

ESSAY_STYLE_FEATURES_SQL = f"SELECT * FROM ({ESSAY_LENGTHS_SQL}) JOIN ({ESSAY_WORD_CLASSES_SQL}) USING (text_id)"

_TERMS = "list_transform(regexp_extract_all(full_text, '[\\p{L}\\p{N}_]{2,}'), lambda x: lower(x))"

ESSAY_VOCABULARY_SQL = f"""
WITH d AS (SELECT unnest(list_distinct({_TERMS})) AS term FROM essays),
n AS (SELECT count(*) AS n FROM essays)
SELECT term, count(*)::BIGINT AS df, ln((1 + (SELECT n FROM n)) / (1 + count(*))) + 1 AS idf
FROM d GROUP BY term
"""

ESSAY_TFIDF_SQL = f"""
WITH v AS ({ESSAY_VOCABULARY_SQL}),
tf AS (SELECT text_id, term, count(*) AS tf FROM (SELECT text_id, unnest({_TERMS}) AS term FROM essays)
       GROUP BY ALL),
w AS (SELECT text_id, tf.term, tf * idf AS w FROM tf JOIN v USING (term))
SELECT text_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY text_id)) AS weight FROM w
"""

_SCORED = "cohesion IS NOT NULL AND syntax IS NOT NULL AND vocabulary IS NOT NULL AND " \
          "phraseology IS NOT NULL AND grammar IS NOT NULL AND conventions IS NOT NULL"

ESSAY_ORDERED_SPLIT_SQL = f"""
WITH s AS (SELECT text_id, row_number() OVER (ORDER BY text_id) - 1 AS position,
                  count(*) OVER () AS n FROM essays WHERE {_SCORED})
SELECT text_id, position::BIGINT AS position,
       CASE WHEN position <= floor(0.8 * n) THEN 'train' WHEN position <= floor(0.9 * n)
            THEN 'validation' ELSE 'test' END AS part FROM s
"""

ESSAY_BASELINE_ERROR_SQL = f"""
WITH sp AS ({ESSAY_ORDERED_SPLIT_SQL}),
e AS (SELECT e.*, sp.part FROM essays e JOIN sp USING (text_id)),
m AS (SELECT {", ".join(f"round_even(avg({c}), 1) AS m_{c}" for c in ESSAY_SCORES)}
      FROM e WHERE part = 'train'),
per AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS target, avg(({c} - m_{c}) ^ 2) AS mse FROM e, m WHERE part = 'test'"
    for c in ESSAY_SCORES)}),
per2 AS (SELECT target, mse, sqrt(mse) AS rmse FROM per WHERE mse IS NOT NULL)
SELECT * FROM per2 UNION ALL SELECT 'mean', avg(mse), avg(rmse) FROM per2 HAVING count(*) > 0
"""
