"""Document fingerprints that tell how much of two texts differs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tessera.llm.texts import saved
from tessera.operators.relational import range_bucket
from tessera.session import shuffle_partitions

CELLS = 24
FIRST_SIZE = 96
PEEL_ROUNDS = 3
CUT_WORDS = 16
PARAGRAPH = r"[^\n]{120,}?[.!?]+(?=\s|$)|[^\n]+"
_CELL = ["cell", "n", "key", "mark"]


def _pieces(paragraph: Column) -> Column:
    """Cuts a paragraph where a hash of the two neighbouring words says so, every ``CUT_WORDS`` words on average."""
    def marked(words: Column) -> Column:
        return F.array_join(F.transform(words, lambda w, i: F.when(
            F.pmod(F.xxhash64(w, F.get(words, i + 1)), F.lit(CUT_WORDS)) == 0, F.concat(w, F.lit("\n"))).otherwise(w)), " ")
    return F.flatten(F.transform(F.array(F.split(paragraph, r"\s+")), lambda words: F.split(marked(words), "\n")))


def paragraph_digests(text: Column) -> Column:
    """64-bit hashes of the distinct paragraphs of a text.

    A paragraph is a line, or in a longer line as many whole sentences as make
    up 120 characters. Each is cut further between words chosen by their
    hash, so an edit leaves the digests of the words before and after it alone.
    """
    parts = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(PARAGRAPH), F.lit(0)), _pieces))
    parts = F.transform(parts, lambda p: F.trim(p))
    return F.array_distinct(F.transform(F.filter(parts, lambda p: p != ""), lambda p: F.xxhash64(p)))


def _entries(key: Column, sign: Column, cells: int) -> Column:
    """What one digest adds to a sketch: one cell in each third of it."""
    third = cells // 3
    return F.array(*[F.struct((F.pmod(F.xxhash64(key, F.lit(i)), F.lit(third)) + i * third).cast("int").alias("cell"),
                              sign.cast("int").alias("n"), key.alias("key"), F.xxhash64(key, F.lit(9)).alias("mark"))
                     for i in range(3)])


def _sketches(digests: DataFrame, by: list[str], cells: int) -> DataFrame:
    """Sums up ``digests`` (key, sign) into cells; equal digests of opposite sign cancel out."""
    return _summed(digests.select(*by, F.inline(_entries(F.col("key"), F.col("sign"), cells))), by)


def _summed(entries: DataFrame, by: list[str]) -> DataFrame:
    return entries.groupBy(*by, "cell").agg(F.sum("n").cast("int").alias("n"), F.bit_xor("key").alias("key"),
                                            F.bit_xor("mark").alias("mark")).filter("n <> 0 or key <> 0 or mark <> 0")


def _peeled(cells: DataFrame, by: list[str], size: int) -> DataFrame:
    """Takes digests that are alone in a cell out of all their cells, again and again.

    Each pass looks at one third of the sketch, where a digest has one cell
    only. Cell -1 counts the digests found. ``cells`` is laid out by ``by``,
    so no pass moves rows between tasks.
    """
    own = F.struct(*_CELL)
    third = size // 3
    for turn in range(3 * PEEL_ROUNDS):
        low = turn % 3 * third
        alone = (F.col("cell").between(low, low + third - 1) & (F.abs("n") == 1)
                 & (F.col("mark") == F.xxhash64("key", F.lit(9))))
        count = F.struct(F.lit(-1).alias("cell"), F.lit(1).alias("n"), F.lit(0).cast("long").alias("key"),
                         F.lit(0).cast("long").alias("mark"))
        found = F.concat(F.array(own, count), _entries(F.col("key"), -F.col("n"), size))
        cells = _summed(cells.select(*by, F.inline(F.when(alone, found).otherwise(F.array(own)))), by)
    return cells


def differences(pairs: DataFrame) -> DataFrame:
    """Number of digests that only one side of each pair has.

    ``pairs`` has id, left and right (arrays of distinct digests). The two
    sides' sketches are subtracted cell by cell and the rest is peeled. Pairs
    that differ in too much for the sketch are tried again with one eight times
    as large, until all are read.
    """
    open_pairs, done, size = pairs, [], FIRST_SIZE
    while True:
        signed = F.concat(F.transform("left", lambda k: F.struct(k.alias("key"), F.lit(1).alias("sign"))),
                          F.transform("right", lambda k: F.struct(k.alias("key"), F.lit(-1).alias("sign"))))
        digests = open_pairs.repartition("id").select("id", F.inline(signed))
        cells = _peeled(_sketches(digests, ["id"], size), ["id"], size)
        read = saved(cells.groupBy("id").agg(F.coalesce(F.sum(F.when(F.col("cell") == -1, F.col("n"))), F.lit(0))
                                             .alias("n_different"), F.max("cell").alias("left_over")), "read")
        done.append(read.filter("left_over = -1").select("id", "n_different"))
        failed = read.filter("left_over > -1").select("id")
        if failed.isEmpty():
            break
        open_pairs, size = saved(open_pairs.join(failed, "id"), "larger"), size * 8
    found = done[0]
    for more in done[1:]:
        found = found.union(more)
    return pairs.select("id").join(found, "id", "left").select("id", F.coalesce("n_different", F.lit(0)).alias("n_different"))


def _likeness(left: Column, right: Column, different: Column) -> Column:
    """Shared digests as a part of all digests of both sides."""
    total = F.size(left) + F.size(right)
    return F.when(total == 0, 1.0).otherwise((total - different) / (total + different))


def with_next_text(docs: DataFrame) -> DataFrame:
    """Adds ``following``: the text of the row with the next smaller doc_id; the first follows the last.

    Rows are cut into ranges of doc_id, each sorted in its own task; each range
    also gets the first row of the one below it.
    """
    order = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))
    docs = docs.withColumn("_order", order)
    docs = docs.withColumn("_range", range_bucket(docs.select("_order"), ["_order"],
                                                  2 * shuffle_partitions(docs.sparkSession)))
    heads = docs.groupBy("_range").agg(F.max("_order").alias("_order")).orderBy("_range").collect()
    above = {low["_order"]: high["_range"] for low, high in zip(heads, heads[1:] + heads[:1])}
    docs = docs.withColumn("_extra", F.lit(0))
    if above:
        ranges = F.create_map(*[F.lit(x) for pair in above.items() for x in pair])
        extra = (docs.filter(F.col("_order").isin(list(above))).withColumn("_range", F.element_at(ranges, F.col("_order")))
                 .withColumn("_extra", F.lit(1)))
        docs = docs.union(extra)
    order = Window.partitionBy("_range").orderBy("_extra", F.desc("_order"), F.xxhash64("text"))
    return docs.withColumn("following", F.lead("text").over(order)).filter("_extra = 0").drop("_order", "_range", "_extra")


def fingerprints_of_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints every text and an edited version of it, and compares them.

    ``docs`` has doc_id and text. In the edited version the last half of the
    characters is replaced by as many from the start of the next document, by
    descending doc_id; the first follows the last. Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next:
    the shared part of all paragraphs of the text and its edited version, and
    of the text and the next document, from 0 to 1.

    A fingerprint lists the filled cells of an invertible Bloom lookup table of
    paragraph digests: cell, count and two sums. Equal texts have equal ones,
    and two can be subtracted. A null text counts as empty; an empty one has an
    empty fingerprint and is wholly like another empty one. A row without
    doc_id comes last. Repeated rows follow each other.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = with_next_text(docs.select(F.col("doc_id").cast("long"), text.alias("text")))
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), size - half),
                      F.substring(F.col("following"), F.lit(1), half))
    rows = rows.withColumn("edited", edited).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", size.cast("long").alias("n_chars"),
        F.sha2(F.encode("edited", "utf-8"), 256).alias("edited_sha256"), paragraph_digests(F.col("text")).alias("own"),
        paragraph_digests(F.col("edited")).alias("edit"), paragraph_digests(F.col("following")).alias("next"))
    rows = saved(rows, "digests")
    pairs = rows.select((F.col("row") * 2).alias("id"), F.col("own").alias("left"), F.col("edit").alias("right")).union(
        rows.select(F.col("row") * 2 + 1, "own", "next"))
    found = (differences(pairs).groupBy(F.shiftright("id", 1).alias("row"))
             .agg(F.max(F.when(F.col("id") % 2 == 0, F.col("n_different"))).alias("edit_different"),
                  F.max(F.when(F.col("id") % 2 == 1, F.col("n_different"))).alias("next_different")))
    versions = rows.repartition("row").select("row", F.inline(F.concat(*[
        F.transform(c, lambda k: F.struct(F.lit(c == "edit").alias("edited"), k.alias("key"), F.lit(1).alias("sign")))
        for c in ("own", "edit")])))
    cell = F.concat_ws(":", "cell", "n", F.lower(F.hex("key")), F.lower(F.hex("mark")))
    sketches = _sketches(versions, ["row", "edited"], CELLS).groupBy("row").agg(
        *[F.array_join(F.array_sort(F.collect_list(F.when(F.col("edited") == of, cell))), " ").alias(name)
          for of, name in ((False, "fingerprint"), (True, "edited_fingerprint"))])
    return rows.join(found, "row").join(sketches, "row", "left").select(
        "doc_id", "n_chars", "edited_sha256", F.coalesce("fingerprint", F.lit("")).alias("fingerprint"),
        F.coalesce("edited_fingerprint", F.lit("")).alias("edited_fingerprint"),
        _likeness(F.col("own"), F.col("edit"), F.col("edit_different")).alias("near_edited"),
        _likeness(F.col("own"), F.col("next"), F.col("next_different")).alias("near_next"))
