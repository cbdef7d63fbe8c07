"""Token counts of a byte-level BPE vocabulary, without producing tokens."""

from __future__ import annotations

import json
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, functions as F

from tessera.llm.texts import blocks, map_batches, step_cache

CACHED_PIECES = 1 << 20

# The split pattern and the byte alphabet that byte-level BPE vocabularies are made for.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_ALPHABET = {b: chr(b) for b in PRINTABLE} | {
    b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}

_WHITE = r"[\t-\r\x{1c}-\x{1f} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def merge_count(symbols: str, ranks: dict[tuple[str, str], int]) -> int:
    """Number of tokens left when no adjacent pair of ``symbols`` can merge.

    Pairs wait in a heap by rank, then position; symbols are linked to their
    neighbours. An entry whose symbols have changed since is passed over.
    """
    size = len(symbols)
    part = list(symbols)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    heap = [(ranks[pair], i, *pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapify(heap)
    merges = 0
    while heap:
        _, i, left, right = heappop(heap)
        j = after[i]
        if part[i] != left or j == size or part[j] != right:
            continue
        merges += 1
        part[i], part[j] = left + right, None
        after[i] = k = after[j]
        if k < size:
            before[k] = i
            pair = (part[i], part[k])
            if pair in ranks:
                heappush(heap, (ranks[pair], i, *pair))
        if (h := before[i]) >= 0:
            pair = (part[h], part[i])
            if pair in ranks:
                heappush(heap, (ranks[pair], h, *pair))
    return size - merges


class _Counter:
    """Counts tokens of one vocabulary file and remembers the counts of short pieces."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        if parsed["model"]["type"] != "BPE" or parsed["normalizer"] or parsed["pre_tokenizer"] != {
                "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}:
            raise ValueError("only plain byte-level BPE vocabularies can be counted")
        pairs = (m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"])
        self.ranks = {(a, b): i for i, (a, b) in enumerate(pairs)}
        self.special = [t["content"] for t in parsed["added_tokens"]]
        self.split = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.known: dict[str, int] = {}
        self.known_tokens: dict[str, int] = {}

    def _plain(self, text: str) -> int:
        return sum(merge_count("".join(map(_ALPHABET.__getitem__, token.encode())), self.ranks)
                   for token in PRE_TOKEN.findall(text))

    def whole(self, text: str) -> int:
        """Tokens of any text; a special token's string is that one token."""
        if len(self.known_tokens) > CACHED_PIECES:
            self.known_tokens.clear()
        parts = self.split.split(text)
        count = len(parts) - 1
        for token in (t for part in parts for t in PRE_TOKEN.findall(part)):
            n = self.known_tokens.get(token)
            if n is None:
                n = self.known_tokens[token] = self._plain(token)
            count += n
        return count

    def pieces(self, pieces: list[str]) -> np.ndarray:
        """Tokens of strings that follow a space, or start with a line break instead."""
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        known = self.known
        counts = [known.get(p) for p in pieces]
        for i, n in enumerate(counts):
            if n is None:
                p = pieces[i]
                counts[i] = known[p] = self._plain(p if p[:1] == "\n" else " " + p)
        return np.array(counts, dtype=np.int64)


@step_cache
def _counter(definition: str) -> _Counter:
    return _Counter(definition)


def _count(texts: pa.Array, counter: _Counter) -> np.ndarray:
    """Token counts per text.

    No token reaches over the start of a space or line break that stands
    alone, so such texts are counted from their distinct pieces. Texts that
    start with white space or have neighbouring white space or special tokens
    are split by the full pattern.
    """
    odd = pc.match_substring_regex(texts, f"^{_WHITE}|{_WHITE}{_WHITE}")
    for special in counter.special:
        odd = pc.or_(odd, pc.match_substring(texts, special))
    odd = odd.to_numpy(zero_copy_only=False)
    plain = pc.if_else(pa.array(odd), "", texts)
    line_break, nothing = pa.scalar("\n", texts.type), pa.scalar("", texts.type)
    lines = pc.replace_substring(pc.binary_join_element_wise(line_break, plain, nothing), "\n", " \n")
    split = pc.split_pattern(lines, " ")
    offsets = split.offsets.to_numpy()
    words = split.values.slice(offsets[0], offsets[-1] - offsets[0]).dictionary_encode()
    sums = np.concatenate([[0], np.cumsum(counter.pieces(words.dictionary.to_pylist())[words.indices.to_numpy()])])
    counts = np.diff(sums[offsets - offsets[0]]) - 2  # the added line break and the nothing before it
    for i in np.flatnonzero(odd):
        counts[i] = counter.whole(texts[i].as_py())
    return counts


def token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per document: doc_id, n_bytes (UTF-8) and n_tokens of its whole text.

    ``tokenizer_file`` is a byte-level BPE definition in JSON, read once on the
    driver. Counts equal those of its own library with default settings and no
    added tokens: initial symbols minus merges. A null text counts as empty
    and has 0 tokens. Rows are counted one by one: repeated rows and null ids
    stay as they are.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition)
        for batch in batches:
            for rows, data, offsets in blocks(batch, "text", 1 << 23):
                texts = rows.column("text").cast(pa.large_string()).fill_null("")
                yield pa.record_batch({"doc_id": rows.column("doc_id"), "n_bytes": pa.array(np.diff(offsets)),
                                       "n_tokens": pa.array(_count(texts, counter))})

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run,
                       "doc_id long, n_bytes long, n_tokens long")
