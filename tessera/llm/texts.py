"""Vectorised access to the bytes of many texts, and hashes of their substrings.

A substring hash is a polynomial over randomised byte values. With prefix sums
over a block of texts, the hash of any substring costs one subtraction and one
multiplication, whatever its length. ``span_hashes`` tell strings apart: they
are taken modulo a prime, in two bases at once. ``quick_hashes`` wrap at 64
bits instead, which is faster, but some long regular strings get the same one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tessera.session import scratch_path, ship_package

BLOCK_BYTES = 1 << 19
FILTER_BITS = 1 << 24

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER_VALUES = _VALUES.copy()
_LOWER_VALUES[ord("A"):ord("Z") + 1] = _VALUES[ord("a"):ord("z") + 1]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 9, 10, 11, 12, 13]] = True
_PRIME = np.uint64((1 << 31) - 1)
_PRIME_BASES = ((1482907561, 918273647), (2023406814, 641302337))
_powers: dict[tuple[int, bool], np.ndarray] = {}
_step_caches: list = []
_last_step: list[str] = []


def saved(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` under the shared folder and reads it back.

    Later steps start from the written files, so a lost executor costs no
    recomputation of the earlier ones.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def step_cache(function):
    """Keeps results for the tasks of one step in a Python worker; the worker's next step drops them."""
    cached = lru_cache(maxsize=2)(function)
    _step_caches.append(cached)
    return cached


def _lean_batches(batches: Iterator[pa.RecordBatch], step: str) -> Iterator[pa.RecordBatch]:
    """The batches, with memory that earlier steps and batches left in the worker given back."""
    if _last_step != [step]:
        _last_step[:] = [step]
        _powers.clear()
        for cached in _step_caches:
            cached.cache_clear()
    for batch in batches:
        pa.default_memory_pool().release_unused()
        yield batch


def map_batches(df: DataFrame, function, schema: str) -> DataFrame:
    """``mapInArrow`` with this package available to the Python workers.

    Workers live on from step to step, so each step frees what the one before kept.
    """
    ship_package(df.sparkSession)
    step = uuid4().hex
    return df.mapInArrow(lambda batches: function(_lean_batches(batches, step)), schema)


def likely_among(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Leaves out most rows of ``df`` whose ``column`` is not in the one column of ``keys``, without a shuffle.

    Every row that has a match stays, and few others as long as there are
    fewer than some million keys. They are known by one bit each in bitmaps
    of 2 MB together, whatever their number.
    """
    def place(name: str):
        return F.pmod(F.xxhash64(F.col(name).cast("long")), F.lit(FILTER_BITS)) + 1

    key = keys.columns[0]
    maps = keys.groupBy(F.bitmap_bucket_number(place(key)).alias("_map")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place(key))).alias("_bits"))
    at = F.bitmap_bit_position(place(column))
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (df.join(F.broadcast(maps), F.bitmap_bucket_number(place(column)) == F.col("_map"))
            .filter(F.getbit(byte, (at % 8).cast("int")) == 1).select(df.columns))


def blocks(batch: pa.RecordBatch, column: str,
           most: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cuts a batch into runs of rows holding about ``most`` bytes of text or binary.

    Yields the rows, their text bytes in one array and the row offsets into
    it. A null text counts as empty; a longer single text is a block itself.
    """
    text = batch.column(column).cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
    data = text.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(text):
        end = int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1
        end = min(max(end, row + 1), len(text))
        own = offsets[row:end + 1]
        yield batch.slice(row, end - row), data[own[0]:own[-1]], own - own[0]
        row = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _modulo(values: np.ndarray) -> np.ndarray:
    return values - values // _PRIME * _PRIME


def _folded(values: np.ndarray) -> np.ndarray:
    """Values below 2 ** 62 made smaller than 2 ** 32, with the same remainder."""
    high = values >> np.uint64(31)
    values &= _PRIME
    values += high
    return values


def _power_table(base: int, size: int, prime: bool = True) -> np.ndarray:
    """Powers 0 to ``size`` or more of ``base``, modulo the prime or 2 ** 64; kept for the next block."""
    known = _powers.get((base, prime))
    if known is None or len(known) <= size:
        known = np.ones(1, dtype=np.uint64)
        while len(known) <= max(size, BLOCK_BYTES):
            step = np.uint64(pow(base, len(known), int(_PRIME) if prime else 1 << 64))
            known = np.concatenate([known, _modulo(known * step) if prime else known * step])
        _powers[base, prime] = known
    return known


def quick_sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``quick_hashes`` reads substring hashes."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * _power_table(_BASE, len(data), False)[:len(data)], out=sums[1:])
    return sums


def quick_hashes(sums: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all substrings of ``width`` bytes, good for ordering them but not for telling them apart."""
    spans = sums[width:] - sums[:len(sums) - width]
    return mix(spans * _power_table(_INVERSE, len(sums), False)[:len(spans)])


def prefix_sums(data: np.ndarray, fold_case: bool = False, family: int = 0) -> list[tuple[int, np.ndarray]]:
    """Prefix sums from which ``span_hashes`` reads substring hashes.

    The hashes of the two families, 0 and 1, are independent of each other.
    """
    values = _modulo(_LOWER_VALUES if fold_case else _VALUES)[data]
    found = []
    for base in _PRIME_BASES[family]:
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_folded(values * _power_table(base, len(data))[:len(data)]), out=sums[1:])
        found.append((pow(base, -1, int(_PRIME)), sums))
    return found


def span_hashes(prefixes: list[tuple[int, np.ndarray]], starts, ends) -> np.ndarray:
    """64-bit hashes of the substrings [start, end); equal strings, equal hashes."""
    one, other = (_modulo(_modulo(sums[ends] - sums[starts]) * _power_table(inverse, len(sums))[starts])
                  for inverse, sums in prefixes)
    return mix(one << np.uint64(31) | other)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of all rows, and each row's first word number.

    Words are runs of bytes other than space, tab, line feed, vertical tab,
    form feed and carriage return.
    """
    word = ~_SPACE[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    first[inner] = word[inner]
    last[inner - 1] = word[inner - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)
