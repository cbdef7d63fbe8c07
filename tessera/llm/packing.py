"""Packing of tokenised documents into training sequences."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from tessera.llm.texts import blocks, map_batches, step_cache

SEQUENCE = 2048
END_ID = 1
CACHED_BYTES = 3 << 22
WORDS_AT_ONCE = 1 << 12


class _WordIds:
    """Token ids of words, each distinct word tokenised once.

    Known words are one Arrow array of bounded size, about a million usual
    words, as a dict of them takes several times the memory.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.clear()

    def clear(self) -> None:
        self.words = pa.array([], pa.string())
        self.ids = np.zeros(0, np.uint32)
        self.sizes = np.zeros(0, np.int64)

    def _tokenise(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words in one array, and how many each word has."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found))

    def of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All known ids in one array, and the start and size of each given distinct word in it."""
        if self.words.nbytes > CACHED_BYTES:
            self.clear()
        slots = pc.index_in(words, value_set=self.words)
        new = words.filter(slots.is_null())
        slots = slots.fill_null(-1).to_numpy().copy()
        slots[slots < 0] = np.arange(len(self.words), len(self.words) + len(new))
        if len(new):
            ids, sizes = zip(*(self._tokenise(new.slice(low, WORDS_AT_ONCE).to_pylist())
                               for low in range(0, len(new), WORDS_AT_ONCE)))
            self.words = pa.concat_arrays([self.words, new])
            self.ids = np.concatenate([self.ids, *ids])
            self.sizes = np.concatenate([self.sizes, *sizes])
        return self.ids, (np.cumsum(self.sizes) - self.sizes)[slots], self.sizes[slots]


@step_cache
def _word_ids(definition: str) -> _WordIds:
    return _WordIds(definition)


def _document_ids(texts: pa.Array, words: _WordIds) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in one array, each text closed by ``END_ID``, and the texts' offsets."""
    split = pc.ascii_split_whitespace(texts)
    offsets = split.offsets.to_numpy()
    # White space at the ends of a text leaves empty words, which have no ids.
    coded = split.values.slice(offsets[0], offsets[-1] - offsets[0]).dictionary_encode()
    known, start, size = words.of(coded.dictionary)
    index = coded.indices.to_numpy()
    size, start = size[index], start[index]
    ends = np.concatenate([[0], np.cumsum(size)])
    ids = known[np.repeat(start - ends[:-1], size) + np.arange(ends[-1])]
    bounds = ends[offsets - offsets[0]]
    return np.insert(ids, bounds[1:], END_ID), bounds + np.arange(len(bounds))


class _Packer:
    """Sum-of-squares packing: a piece joins the fill level that leaves the
    squared counts of partly filled sequences smallest."""

    def __init__(self, size: int, first_sequence: int):
        self.size, self.next = size, first_sequence
        self.counts = np.zeros(size + 1, dtype=np.int64)
        self.open: list[list[list]] = [[] for _ in range(size + 1)]
        self.done: list[tuple] = []

    def _close(self, pieces: list) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            self.done.append((doc, start, len(ids), total, self.next, offset, ids.tobytes()))
            offset += len(ids)
        self.next += 1

    def add(self, doc, ids: np.ndarray) -> None:
        """Places a document; whole sequences are cut from its front first."""
        total, start = len(ids), 0
        while total - start >= self.size:
            self._close([(doc, start, ids[start:start + self.size], total)])
            start += self.size
        piece = total - start
        if not piece:
            return
        # Change of the squared counts when level h becomes h + piece; level 0 is a new sequence.
        levels = self.size - piece + 1
        change = 2 * self.counts[piece:] + 1
        change[-1] = 0
        change[1:] -= 2 * self.counts[1:levels] - 1
        change[1:][self.counts[1:levels] == 0] = np.iinfo(np.int64).max
        level = int(np.argmin(change))
        pieces = self.open[level].pop() if level else []
        self.counts[level] -= level > 0
        pieces.append((doc, start, ids[start:].copy(), total))
        if level + piece == self.size:
            self._close(pieces)
        else:
            self.open[level + piece].append(pieces)
            self.counts[level + piece] += 1

    def finish(self) -> None:
        """Fills up what is still open, cutting pieces where a sequence ends."""
        row, room = [], self.size
        for pieces in (p for level in reversed(self.open) for p in level):
            for doc, start, ids, total in pieces:
                while len(ids):
                    row.append((doc, start, ids[:room], total))
                    start, room, ids = start + len(ids[:room]), room - len(ids[:room]), ids[room:]
                    if not room:
                        self._close(row)
                        row, room = [], self.size
        if row:
            self._close(row)


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE) -> DataFrame:
    """Packs the token ids of all documents into sequences of at most ``size`` ids.

    ``tokenizer_file`` defines a tokenizer that drops white space, so words
    can be tokenised on their own. Each document ends with id 1. Returns one
    row per piece: doc_id, start (ids of its document before it), length,
    doc_tokens, sequence_id, offset (in its sequence, gapless from 0) and ids
    (little-endian unsigned 32-bit).

    Every task packs the rows it reads, holding only partly filled sequences,
    and in the end leaves one sequence short at most. Sequence numbers start
    with the task's partition number, so a repeated task gives the same ones.
    A null or empty text is the single id 1. Repeated rows and null ids are
    packed like any others.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(definition)
        packer = _Packer(size, TaskContext.get().partitionId() << 40)

        def packed() -> pa.RecordBatch:
            done, packer.done = packer.done, []
            columns = list(zip(*done)) or [()] * 7
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 6 + [pa.binary()])],
                                   ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        for batch in batches:
            for rows, _, _ in blocks(batch, "text", 1 << 21):
                ids, bounds = _document_ids(rows.column("text").cast(pa.string()).fill_null(""), words)
                for doc, low, high in zip(rows.column("doc_id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                    packer.add(doc, ids[low:high])
                yield packed()
        packer.finish()
        yield packed()

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run,
                       "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
