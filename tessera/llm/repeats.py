"""Removal of long byte strings that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tessera.llm.texts import (
    blocks, map_batches, mix, prefix_sums, quick_hashes, quick_sums, saved, span_hashes, word_spans)
from tessera.session import ship_package

WINDOW = 400
ANCHOR = 100
PART = 16
SPREAD = 4
WORDS = 51
CODE = 4
RUN = "ref long, base int, first int, last int, lead int, key long, cover long"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values, in two passes."""
    size = -(-len(values) // width) * width
    padded = np.full(size, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:len(values)] = values
    grid = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    back = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:len(values) - width + 1], ahead[width - 1:len(values)])


def anchored_runs(data: np.ndarray, offsets: np.ndarray, window: int,
                  anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows that share an anchor.

    A window's anchor is its ``anchor``-byte string of least hash, so equal
    windows have equal anchors wherever they stand. Returns the first and the
    last window start of each run, the anchor's place, a hash of the anchor
    and a hash of everything that the run's windows cover.
    """
    none = np.zeros(0, dtype=np.int64)
    if len(data) < window:
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    order = quick_hashes(quick_sums(data), anchor) & np.uint64(0xFFFFFFFF00000000)
    order |= np.arange(len(order), dtype=np.uint64)
    least = _sliding_minimum(order, window - anchor + 1)
    room = np.repeat(offsets[1:], np.diff(offsets))[:len(least)] - np.arange(len(least)) >= window
    turn = np.flatnonzero(least[1:] != least[:-1]) + 1
    change = np.zeros(len(least) + 1, dtype=bool)
    change[turn] = True
    change[0] = change[-1] = True
    change[1:-1] |= room[1:] != room[:-1]
    edges = np.flatnonzero(change)
    first, last = edges[:-1], edges[1:] - 1
    first, last = first[room[first]], last[room[first]]
    place = (least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return (first, last, place, span_hashes(prefix_sums(data), place, place + anchor),
            _cover_hashes(data, first, last, place, window))


def _cover_hashes(data, first, last, place, window) -> np.ndarray:
    """Hashes of all that the windows first..last cover, and of where the anchor lies in it.

    They are independent of the key's hash, so a window is known by 128 bits.
    """
    shape = (place - first) * (1 << 20) + last - first
    return mix(span_hashes(prefix_sums(data, family=1), first, last + window) + shape.astype(np.uint64))


def _run_batch(rows: pa.RecordBatch, row: np.ndarray, first, last, lead, key, cover) -> pa.RecordBatch:
    at = pa.array(row)
    return pa.record_batch({
        "ref": rows.column("ref").take(at), "base": rows.column("base").take(at),
        "first": pa.array(first.astype(np.int32)), "last": pa.array(last.astype(np.int32)),
        "lead": pa.array(lead.astype(np.int32)),
        "key": pa.array(key.view(np.int64)), "cover": pa.array(cover.view(np.int64)),
    })


def _whole_runs(window: int, anchor: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in blocks(batch, "bytes"):
                first, last, place, key, cover = anchored_runs(data, offsets, window, anchor)
                row = np.searchsorted(offsets, first, side="right") - 1
                yield _run_batch(rows, row, first - offsets[row], last - offsets[row], place - first, key, cover)
    return run


def _parts(window: int, width: int):
    """Cuts each excerpt's run of windows into parts of at most ``width`` windows.

    Cuts stand at multiples of ``width`` from the anchor, so equal windows lie
    in parts that have the same bytes in common.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in blocks(batch, "bytes"):
                base = rows.column("base").to_numpy(zero_copy_only=False)
                lead = rows.column("lead").to_numpy(zero_copy_only=False)
                size = np.diff(offsets) - window + 1
                row = np.repeat(np.arange(len(size)), size)
                start = np.arange(len(row)) + row * (window - 1)
                place = (offsets[:-1] + lead)[row]
                part = (place - start) // width
                edge = np.flatnonzero((np.diff(part, prepend=part[0] - 1) != 0) | (np.diff(row, prepend=0) != 0))
                end = start[np.append(edge[1:], len(start)) - 1]
                row, start, place, part = row[edge], start[edge], place[edge], part[edge]
                common = place - part * width
                key = mix(span_hashes(prefix_sums(data), common, common - width + 1 + window) + part.astype(np.uint64))
                shift = base[row] - offsets[row]
                yield _run_batch(rows, row, start + shift, end + shift, place - start, key,
                                 _cover_hashes(data, start, end, place, window))
    return run


def _excerpts(texts: DataFrame, runs: DataFrame, window: int) -> DataFrame:
    """The bytes that each run's windows cover, from ``texts`` that start at byte ``base``."""
    own = runs.groupBy("ref", "base").agg(F.collect_list(F.struct("first", "last", "lead")).alias("runs"))
    cut = F.transform("runs", lambda r: F.struct(
        r["first"].alias("base"), r["lead"].alias("lead"),
        F.substring(F.col("bytes"), r["first"] - F.col("base") + 1, r["last"] - r["first"] + window).alias("bytes")))
    return texts.select("ref", "base", "bytes").join(own, ["ref", "base"]).select("ref", F.inline(cut))


def _matching(runs: DataFrame, kinds: DataFrame, on: list[str]) -> DataFrame:
    """The rows of ``runs`` whose ``on`` columns are in ``kinds`` (distinct).

    Rows of one kind go to ``SPREAD`` tasks in turn, so a passage that fills a
    large part of the corpus isn't one task's work.
    """
    turn = F.pmod(F.monotonically_increasing_id(), F.lit(SPREAD)).cast("int")
    turns = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))
    return (runs.withColumn("_turn", turn)
            .join(kinds.select(*on, turns.alias("_turn")), [*on, "_turn"]).drop("_turn"))


def _sift(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits runs into repeated ones and those still open; the rest has no repeats.

    A run is repeated if all that its windows cover occurs elsewhere in the
    same way. It is open if only its common bytes do: then some of its windows
    may be repeated. One run of each repeated kind stays open beside others
    with the same common bytes, as their windows may equal its own.
    """
    keys = runs.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key")
    runs = saved(_matching(runs, keys, ["key"]), "runs")
    kinds = saved(runs.groupBy("key", "cover").agg(
        F.count("*").alias("n"), F.min(F.struct("ref", "base", "first", "last", "lead")).alias("one")), "kinds")
    repeated = _matching(runs, kinds.filter("n > 1"), ["key", "cover"]).select("ref", "first", "last")
    several = kinds.groupBy("key").agg(F.count("*").alias("kinds")).filter("kinds > 1").select("key")
    return repeated, kinds.join(several, "key").select("one.*")


def repeated_windows(texts: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """Byte windows of ``texts`` (ref, bytes) that also start anywhere else.

    Returns (ref, first, last): every ``window``-byte string of that text
    starting from ``first`` to ``last`` occurs at another place, in the same
    or another row. Windows are sifted in three steps of ever smaller runs:
    all windows of an anchor, then ``PART`` of them, then single ones. Each
    step counts hashes by aggregates, so no text or group is gathered, and
    only the edges of repeated passages reach the later steps.
    """
    texts = texts.select("ref", F.lit(0).alias("base"), "bytes")
    repeated, open_runs = _sift(saved(map_batches(texts, _whole_runs(window, anchor), RUN), "runs"))
    excerpts = saved(_excerpts(texts, open_runs, window), "excerpts")
    repeated_parts, open_runs = _sift(saved(map_batches(excerpts, _parts(window, PART), RUN), "parts"))
    single = map_batches(_excerpts(excerpts, open_runs, window), _parts(window, 1), RUN)
    return repeated.union(repeated_parts).union(_sift(saved(single, "windows"))[0])


def _word_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text as one hash of ``CODE`` bytes per word."""
    for batch in batches:
        for rows, data, offsets in blocks(batch, "bytes"):
            starts, ends, firsts = word_spans(data, offsets)
            codes = (span_hashes(prefix_sums(data), starts, ends) >> np.uint64(32)).astype("<u4").tobytes()
            yield pa.record_batch({"ref": rows.column("ref"), "bytes": pa.array(
                [codes[CODE * a:CODE * b] for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist())], pa.binary())})


def _cut(window: int, by_words: bool = False):
    def run(texts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for text, runs in texts:
            rows = []
            for data, own in zip(text, runs):
                data = data or b""
                kept, end, spans = [], 0, 0
                ranges = [(r["first"], r["last"] + window) for r in own] if own is not None else []
                if by_words and ranges:
                    starts, ends, _ = word_spans(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
                    ranges = [(int(starts[a]), int(ends[b - 1])) for a, b in ranges]
                for first, last in sorted(ranges):
                    if first > end or not spans:
                        kept.append(data[end:first])
                        spans += 1
                    end = max(end, last)
                kept.append(data[end:])
                kept = b"".join(kept)
                rows.append((kept, len(data) - len(kept), spans))
            yield pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])
    return run


def cut_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Removes every byte covered by a ``window``-byte string that occurs twice.

    Adds a struct ``cut`` to ``docs``: kept (the remaining UTF-8 bytes,
    joined), n_removed and n_spans (maximal removed runs of bytes). All
    occurrences go, the first included; strings are judged on the input and
    never cross rows. Other columns are left as they are.

    A null text counts as empty and nothing is removed from it, nor from texts
    shorter than the window. Repeated rows are copies of each other and go
    whole if long enough. Rows are matched to their spans by a 64-bit hash of
    the text, so null and repeated ids do no harm.
    """
    text = F.encode(F.col("text").cast("string"), "utf-8")
    ref = F.xxhash64(F.col("text").cast("string"), F.length(text))
    return _without_runs(docs, repeated_windows(docs.select(ref.alias("ref"), text.alias("bytes")), window),
                         _cut(window))


def cut_repeated_words(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """Removes every passage of ``words`` words or more that occurs twice, however short the words.

    Like ``cut_repeats``, but counts words instead of bytes and cuts between
    words only. White space between words may differ.
    """
    text = F.encode(F.col("text").cast("string"), "utf-8")
    ref = F.xxhash64(F.col("text").cast("string"), F.length(text))
    codes = saved(map_batches(docs.select(ref.alias("ref"), text.alias("bytes")), _word_codes,
                              "ref long, bytes binary"), "words")
    runs = repeated_windows(codes, words * CODE, max(words // 4, 1) * CODE)
    runs = runs.select("ref", F.ceil(F.col("first") / CODE).cast("int").alias("first"),
                       F.floor(F.col("last") / CODE).cast("int").alias("last")).filter("first <= last")
    return _without_runs(docs, runs, _cut(words, by_words=True))


def _without_runs(docs: DataFrame, runs: DataFrame, function) -> DataFrame:
    """Adds what ``function`` leaves of each text without its runs."""
    text = F.encode(F.col("text").cast("string"), "utf-8")
    ref = F.xxhash64(F.col("text").cast("string"), F.length(text))
    spans = runs.distinct().groupBy("ref").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    ship_package(docs.sparkSession)
    cut = F.pandas_udf(function, "kept binary, n_removed long, n_spans long")
    spans = spans.select(F.col("ref").alias("_ref"), F.col("spans").alias("_spans"))
    return (docs.join(spans, ref == F.col("_ref"), "left")
            .withColumn("cut", cut(text, F.col("_spans"))).drop("_ref", "_spans"))
