"""Feature preparation and data-parallel training of small networks.

Scaling and pooling are array expressions. Networks train on shards of the
training rows, hashed by id, one task each. An epoch is one pass of every task
over all its rows in mini-batches. After a number of epochs the tasks return
their weights, which are averaged by rows on an executor and sent out again;
the driver holds one set.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.netmath import (NetConfig, descend, forward, gradients, loss_gradient, penalty,
                                       starting_weights)
from tessera.session import cut_lineage, ship_package

# Least number of shards, and the rows of a shard beyond which there are more.
SHARDS = 4
SHARD_ROWS = 5000
# Large networks have up to SPREAD shards earlier, one for each SHARD_WORK of weights times rows.
SPREAD = 12
SHARD_WORK = 1 << 29
# Rows of a shard for each copy of a small network that trains side by side with others, and the weights of all copies.
COPY_ROWS = 600
COPY_WEIGHTS = 1 << 16
# Weights that are merged in one piece.
PIECE = 1 << 18
# Epochs between two merges of the weights.
LOCAL_EPOCHS = 20

# ------------------------------------------------------------ features

def minmax_bounds(train: DataFrame, cols: Sequence[str]) -> tuple[list[float], list[float]]:
    """Per-column minimum and maximum over the training rows (one aggregate)."""
    row = train.agg(*[F.min(c).alias(f"lo{i}") for i, c in enumerate(cols)],
                    *[F.max(c).alias(f"hi{i}") for i, c in enumerate(cols)]).first()
    return ([row[f"lo{i}"] for i in range(len(cols))], [row[f"hi{i}"] for i in range(len(cols))])


def minmax_array(cols: Sequence[str], lo: Sequence[float], hi: Sequence[float]) -> Column:
    """``(x - min) / (max - min)`` per column as one array; a constant column
    scales to 0; values outside the training range are not clipped."""
    parts = []
    for c, a, b in zip(cols, lo, hi):
        if a is None or b is None or b == a:
            parts.append(F.when(F.col(c).isNotNull(), F.lit(0.0)))
        else:
            parts.append((F.col(c) - F.lit(a)) / F.lit(b - a))
    return F.array(*parts)


def pool_triples(arr: str | Column, weights: Sequence[float]) -> Column:
    """Weighted sum of each consecutive group of ``len(weights)`` values."""
    arr = F.col(arr) if isinstance(arr, str) else arr
    k = len(weights)

    def pooled(j):
        total = F.lit(0.0)
        for i, w in enumerate(weights):
            total = total + F.lit(w) * F.element_at(arr, j * k + i + 1)
        return total
    n_groups = F.floor(F.size(arr) / k)
    return F.transform(F.sequence(F.lit(0), (n_groups - 1).cast("int")), pooled)


# ------------------------------------------------------------ training

@dataclass(frozen=True)
class Inputs:
    """Where a table holds the ``width`` inputs of a network.

    ``columns`` is one array column, or the positions and the values of sparse
    rows, where values of the same position add up.
    """
    width: int
    columns: tuple[str, ...] = ("features",)


class _Rows:
    """Inputs of many rows, given out as dense matrices of a few."""

    def __init__(self, batches: list[pd.DataFrame], inputs: Inputs):
        values = [v for b in batches for v in b[inputs.columns[-1]]]
        self.width, self.ends = inputs.width, np.cumsum([0] + [len(v) for v in values])
        self.values = np.concatenate(values + [np.zeros(0)]).astype(np.float32)
        self.places = None
        if len(inputs.columns) == 2:
            places = [p for b in batches for p in b[inputs.columns[0]]]
            self.places = np.concatenate(places + [np.zeros(0)]).astype(np.int32)

    def take(self, rows: np.ndarray) -> np.ndarray:
        if self.places is None:
            return self.values.reshape(-1, self.width)[rows]
        out = np.zeros(len(rows) * self.width, dtype=np.float32)
        lengths = self.ends[rows + 1] - self.ends[rows]
        own = np.repeat(self.ends[rows + 1] - np.cumsum(lengths), lengths) + np.arange(lengths.sum())
        np.add.at(out, np.repeat(np.arange(len(rows)) * self.width, lengths) + self.places[own], self.values[own])
        return out.reshape(-1, self.width)


def input_matrix(batch: pd.DataFrame, inputs: Inputs) -> np.ndarray:
    """The inputs of a batch, one row each."""
    return _Rows([batch], inputs).take(np.arange(len(batch)))


def _outputs(cfg: NetConfig, params: list[np.ndarray], rows: _Rows) -> np.ndarray:
    """Outputs of every target (first axis) for all rows."""
    n = len(rows.ends) - 1
    return np.concatenate([np.zeros((len(params[-1]), 0))] + [
        forward(cfg, params, rows.take(np.arange(i, min(i + 1024, n))))[0] for i in range(0, n, 1024)], axis=1)


def _labels(batches: list[pd.DataFrame], labels: list[str]) -> np.ndarray:
    return np.concatenate([np.zeros((0, len(labels)))] + [b[labels] for b in batches]).T.astype(np.float32)


def _errors(out: np.ndarray, y: np.ndarray) -> list[float]:
    """Summed squared error of the rows that have a label, and their number."""
    known = ~np.isnan(y)
    return [float(((out - y)[known] ** 2).sum()), float(known.sum())]


def _training_task(cfg: NetConfig, sent, inputs: Inputs, labels: list[str], epochs: range, track: bool):
    """Measures the weights as they were sent, trains on a shard for some epochs and returns sums to merge."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = list(batches)
        parts = [[b[b["_train"] == own] for b in kept] for own in (True, False)]
        (x, y), held_out = ((_Rows(p, inputs), _labels(p, labels)) for p in parts)
        del kept, parts
        state, layers = sent.value, len(cfg.layers())
        errors = [0.0] * 4
        if track:
            errors = _errors(_outputs(cfg, state[:2 * layers], x), y) + _errors(
                _outputs(cfg, state[:2 * layers], held_out[0]), held_out[1])
        n = y.shape[1]
        copies = max(1, min(n // COPY_ROWS, COPY_WEIGHTS // sum(a.size for a in state)))
        state = [np.repeat(a[None], copies, axis=0) for a in state]
        params, squares = state[:2 * layers], state[2 * layers:]
        # Copies of fewer rows than others get rows without a label.
        y = np.concatenate([y, np.full((len(labels), 1), np.nan, dtype=np.float32)], axis=1)
        for epoch in epochs:
            rng = np.random.default_rng([cfg.seed, n, epoch])
            order = np.append(rng.permutation(n), np.full(-n % copies, n)).reshape(-1, copies).T
            for i in range(0, order.shape[1], cfg.batch):
                part = order[:, i:i + cfg.batch]
                taken = x.take(np.minimum(part, n - 1).ravel()).reshape(copies, 1, part.shape[1], -1)
                out, tape = forward(cfg, params, taken, rng)
                error = loss_gradient(cfg, out, y[:, part].swapaxes(0, 1))
                descend(cfg, params, gradients(cfg, params, tape, error), squares)
        weights = np.concatenate([a.mean(axis=0).ravel() for a in state]).astype(float) * n
        sums = np.array([*errors, n, *weights])
        pieces = range(0, len(sums), PIECE)
        yield pd.DataFrame({"piece": np.arange(len(pieces)), "sums": [sums[i:i + PIECE].tobytes() for i in pieces]})
    return run


def _added_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals = {}
    for batch in batches:
        for piece, sums in zip(batch["piece"], batch["sums"]):
            totals[piece] = totals.get(piece, 0.0) + np.frombuffer(sums)
    yield pd.DataFrame({"piece": list(totals), "sums": [t.tobytes() for t in totals.values()]})


@dataclass
class FittedNetwork:
    """Trained networks, one per label, and the errors after each epoch."""
    cfg: NetConfig
    inputs: Inputs
    labels: list[str]
    params: list[np.ndarray]
    history: list[dict] = field(default_factory=list)


def fit_network(train: DataFrame, cfg: NetConfig, inputs: Inputs, id_col: str, labels: list[str],
                valid: DataFrame | None = None, shards: int | None = None, local_epochs: int = LOCAL_EPOCHS,
                track: bool = False) -> FittedNetwork:
    """Trains one network per label on ``train``, all of them in the same pass.

    The labels' networks have equal settings and read the same rows; a row
    without one of the labels teaches the others. There are ``shards`` tasks,
    by default ``SHARDS`` or as many as keep a shard near ``SHARD_ROWS`` rows,
    which its task holds in memory. They merge their weights after every
    ``local_epochs`` epochs, and after each one with ``track``. The history
    then has per epoch the mean squared training error, the weight penalty and
    the RMSE on ``valid``, all of the merged weights. An empty ``train`` leaves
    the starting weights.
    """
    spark = train.sparkSession
    ship_package(spark)
    cols = [id_col, *inputs.columns, *(F.col(c).cast("double").alias(c) for c in labels)]
    data = train.select(*cols).withColumn("_train", F.lit(True))
    if valid is not None:
        data = data.unionByName(valid.select(*cols).withColumn("_train", F.lit(False)))
    known = train.agg(F.count("*"), *(F.avg(c) for c in labels)).first()
    state = starting_weights(cfg, inputs.width, [m or 0.0 for m in known[1:]])
    work = known[0] * sum(a.size for a in state)
    shards = shards or max(SHARDS, -(-known[0] // SHARD_ROWS), min(SPREAD, work // SHARD_WORK))
    # Sorted, so that a shard trains alike wherever it runs.
    data = cut_lineage(data.repartition(shards, id_col).sortWithinPartitions(F.xxhash64(id_col), id_col))
    layers = len(state)
    if cfg.optimizer == "rmsprop":
        state += [np.zeros_like(p) for p in state]
    step = 1 if track else local_epochs
    pieces = -(-(5 + sum(a.size for a in state)) // PIECE)
    history = []
    for low in range(1, cfg.epochs + 1 + track, step):
        sent = spark.sparkContext.broadcast(state)
        task = _training_task(cfg, sent, inputs, labels, range(low, min(low + step, cfg.epochs + 1)), track)
        merged = (data.mapInPandas(task, "piece long, sums binary").repartition(min(pieces, SPREAD), "piece")
                  .mapInPandas(_added_up, "piece long, sums binary").collect())
        sent.unpersist()
        if not merged:
            break  # no rows
        errors, n, sums = np.split(np.concatenate([np.frombuffer(m.sums) for m in sorted(merged)]), [4, 5])
        if track and low > 1:
            history.append({"epoch": low - 1, "train_mse": errors[0] / errors[1] if errors[1] else math.nan,
                            "val_rmse": math.sqrt(errors[2] / errors[3]) if errors[3] else math.nan,
                            "penalty": penalty(cfg, state[:layers])})
        if n[0]:
            ends = np.cumsum([a.size for a in state])[:-1]
            state = [m.reshape(a.shape).astype(np.float32) for m, a in zip(np.split(sums / n[0], ends), state)]
    return FittedNetwork(cfg, inputs, labels, state[:layers], history)


def score_network(df: DataFrame, model: FittedNetwork, id_col: str) -> DataFrame:
    """``id`` and one prediction per label, in a column of its name: one forward pass per batch of rows."""
    ship_package(df.sparkSession)
    sent = df.sparkSession.sparkContext.broadcast(model.params)
    cfg, inputs, labels = model.cfg, model.inputs, model.labels

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = _outputs(cfg, sent.value, _Rows([batch], inputs))
            yield pd.DataFrame({id_col: batch[id_col], **dict(zip(labels, out.astype(float)))})

    id_type = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, *inputs.columns).mapInPandas(
        run, ", ".join([f"`{id_col}` {id_type}", *(f"`{c}` double" for c in labels)]))


def cross_entropy(df: DataFrame, onehot: str, probs: str, floor: float = 1e-15) -> Column:
    """Mean over rows of -sum(y * ln p), p clamped to at least ``floor``
    (the log of 0 is undefined)."""
    per_row = F.aggregate(
        F.zip_with(onehot, probs, lambda y, p: y * F.log(F.greatest(p, F.lit(floor)))),
        F.lit(0.0), lambda acc, v: acc + v)
    return F.avg(-per_row)
