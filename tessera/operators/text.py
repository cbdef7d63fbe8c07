"""Text features as column expressions.

Tokenising, sentence cutting and length measures are regex and higher-order
array expressions evaluated inside the JVM on each row, so they need no
shuffle. Word classes join a lexicon on distinct words. Corpus statistics
(document frequency, idf, tf-idf) are aggregates.

Patterns use Unicode classes so accented letters stay inside words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import TERM_RUN, WORD_CHARS, col, trim_ws

# A word is a run of letters, digits and underscores; any other character
# that is not white space is a token on its own.
TOKEN_PATTERN = WORD_CHARS + r"+|[^\p{L}\p{N}_\s]"
# A sentence ends after a run of '.', '!' or '?'; a last piece without an
# end mark is still a sentence.
SENTENCE_PATTERN = r"[^.!?]*[.!?]+|[^.!?]+"


def tokens(text: str | Column) -> Column:
    """Word and punctuation tokens, in text order (empty for NULL text)."""
    return F.coalesce(F.regexp_extract_all(col(text), F.lit(TOKEN_PATTERN), 0),
                      F.array().cast("array<string>"))


def sentences(text: str | Column) -> Column:
    """Trimmed, non-empty sentences, in text order."""
    pieces = F.regexp_extract_all(col(text), F.lit(SENTENCE_PATTERN), 0)
    return F.coalesce(F.filter(F.transform(pieces, lambda s: trim_ws(s)), lambda s: s != ""),
                      F.array().cast("array<string>"))


def terms(text: str | Column) -> Column:
    """Lower-cased runs of two or more word characters, with repeats."""
    return F.coalesce(F.transform(F.regexp_extract_all(col(text), F.lit(TERM_RUN), 0),
                                  lambda t: F.lower(t)),
                      F.array().cast("array<string>"))


def sentence_table(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, pos, sentence)`` for every sentence of every document."""
    return docs.select(id_col, F.posexplode(sentences(text_col)).alias("pos", "sentence"))


def token_table(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, pos, token)`` for every token of every document."""
    return docs.select(id_col, F.posexplode(tokens(text_col)).alias("pos", "token"))


WORD_CLASSES = ["noun", "adj", "verb", "adv", "adp", "conj", "det", "pron", "punct"]
# Word class by a tag's first letter, and by the whole tag.
TAG_LETTERS = {"N": "noun", "J": "adj", "V": "verb", "R": "adv"}
TAGS = {"IN": "adp", "CC": "conj", "DT": "det", "PRP": "pron", "PRP$": "pron", ".": "punct"}
# Longest word ending that tells the class of a word outside the lexicon.
LONGEST_ENDING = 6
# Listed words that must share an ending before it tells anything.
ENDING_WORDS = 40


def _matched(key: Column, classes: dict[str, str]) -> Column:
    return F.coalesce(*(F.when(key == k, F.lit(v)) for k, v in classes.items()))


def tag_class(tag: str | Column) -> Column:
    """Word class of a Penn tag; NULL for tags of none of the nine classes."""
    return F.coalesce(_matched(F.substring(col(tag), 1, 1), TAG_LETTERS), _matched(col(tag), TAGS))


def _commonest(rows: DataFrame, key: str, least: int = 1) -> DataFrame:
    """The class that most rows of a key have, ties to the first by name; keys of ``least`` rows or more."""
    counts = rows.groupBy(key, "class").agg(F.count("*").alias("_n"))
    return (counts.groupBy(key).agg(F.min_by("class", F.struct(-F.col("_n"), "class")).alias("class"), F.sum("_n").alias("_n"))
            .where(F.col("_n") >= least).drop("_n"))


def word_classes(words: DataFrame, lexicon: DataFrame, ending_words: int = ENDING_WORDS) -> DataFrame:
    """``(word, class)`` for every distinct ``word``, by a lexicon of ``word`` and ``tag``.

    A listed word has its commonest tag's class, or none if that tag belongs
    to no class. Any other word has the class that most listed words with the
    same ending have, for the longest ending of up to ``LONGEST_ENDING``
    characters that ``ending_words`` of them share; a noun without one. Tokens that do not
    start with a letter have no class unless listed. Words are compared in
    lower case.
    """
    listed = lexicon.where("word is not null").select(F.lower("word").alias("word"),
                                                      F.coalesce(tag_class("tag"), F.lit("")).alias("class"))
    listed = _commonest(listed, "word")
    found = words.select(F.lower("word").alias("word")).distinct().join(listed, "word", "left")
    is_word = F.col("word").rlike(r"^\p{L}")
    ending = F.transform(F.sequence(F.lit(1), F.lit(LONGEST_ENDING)), lambda n: F.right("word", n))
    endings = _commonest(listed.where(is_word & (F.col("class") != "")).select(
        F.explode(F.array_distinct(ending)).alias("ending"), "class"), "ending", ending_words)
    guessed = (found.where(F.col("class").isNull() & is_word)
               .select("word", F.explode(F.array_distinct(ending)).alias("ending")).join(endings, "ending")
               .groupBy("word").agg(F.max_by("class", F.length("ending")).alias("guess")))
    known = F.when(F.col("class").isNotNull(), F.nullif("class", F.lit("")))
    return found.join(guessed, "word", "left").select(
        "word", F.when(F.col("class").isNull() & is_word, F.coalesce("guess", F.lit("noun"))).otherwise(known)
        .alias("class"))


def word_class_counts(docs: DataFrame, id_col: str, text_col: str, lexicon: DataFrame) -> DataFrame:
    """``id`` and nine counts, the tokens of each word class in every document.

    Each distinct word is looked up once. Documents without a token of any
    class have counts of 0; ``id`` must be unique.
    """
    words = (docs.select(id_col, F.explode(tokens(text_col)).alias("word")).groupBy(id_col, F.lower("word").alias("word"))
             .agg(F.count("*").alias("_n")))
    counts = (words.join(word_classes(words, lexicon), "word").groupBy(id_col).agg(
        *(F.sum(F.when(F.col("class") == c, F.col("_n")).otherwise(0)).cast("int").alias(f"{c}_count")
          for c in WORD_CLASSES)))
    return docs.select(id_col).join(counts, id_col, "left").fillna(0, [f"{c}_count" for c in WORD_CLASSES])


def length_counts(toks: str | Column, sents: str | Column) -> dict[str, Column]:
    """Length measures from token and sentence array columns."""
    n_words, n_sents = F.size(col(toks)), F.size(col(sents))
    return {
        "num_words": n_words.cast("int"),
        "num_sents": n_sents.cast("int"),
        "avg_word_sent": F.when(n_sents > 0, n_words / n_sents),
    }


def idf_of(df_counts: DataFrame, n_docs: int) -> DataFrame:
    return df_counts.withColumn("idf", F.log((F.lit(1.0) + n_docs) / (F.col("df") + 1.0)) + 1.0)


def fit_vocabulary(docs: DataFrame, text_col: str) -> DataFrame:
    """``(term, df, idf)`` with idf = ln((1 + N) / (1 + df)) + 1 over all
    documents, empty and repeated ones included."""
    n_docs = docs.count()
    per_doc = docs.select(F.explode(F.array_distinct(terms(text_col))).alias("term"))
    df = per_doc.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return idf_of(df, n_docs)


def term_counts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, term, tf)``: occurrences of each term in each document."""
    return (docs.select(id_col, F.explode(terms(text_col)).alias("term"))
            .groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf")))


def tfidf(docs: DataFrame, id_col: str, text_col: str,
          vocabulary: DataFrame | None = None) -> DataFrame:
    """Sparse ``(id, term, weight)``: tf x idf, L2-normalised per document.

    Texts are tokenised once: document frequencies are counted from the
    (document, term) counts themselves. The idf join is planned by adaptive
    execution from the measured vocabulary size: broadcast when small,
    otherwise a shuffle join whose tasks for very common terms are split.
    """
    tf = term_counts(docs, id_col, text_col)
    if vocabulary is None:
        vocabulary = idf_of(tf.groupBy("term").agg(F.count(F.lit(1)).alias("df")), docs.count())
    idf = vocabulary.select("term", "idf")
    raw = tf.join(idf, "term").withColumn("_w", F.col("tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy(id_col)))
    return raw.select(id_col, "term", (F.col("_w") / norm).alias("weight"))
