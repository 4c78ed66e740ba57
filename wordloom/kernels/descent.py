"""The two halves of a training pass: a tile's sums, and a shard's update.

Cells, vectors and sums move in bulk, as rows of ``tile``, ``shard`` and a ``payload`` of arrays::

    shard --(places, vectors, biases)--> work_tile --(sums per word)--> gather_shard

A shard's own state travels as such a row too, under a negative tile number, so a pass depends on
nothing but the pass before it and the cells. On the way out it takes the place of the shard's
largest parcel: that tile reads its vectors from the state, and passes the state on.

With its sums, a tile says which words it needs for the batch of the next pass. Only their vectors
are sent then, unless that pass measures the cost of all cells.
"""

from __future__ import annotations

import io
import pickle
from bisect import bisect_left
from dataclasses import dataclass, field
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordloom.kernels.arrays import (
    as_matrix,
    as_list_array,
    table_to_columns,
    group_indices_by_value,
)
from wordloom.kernels.draws import BatchSampler, is_sampled
from wordloom.kernels.gradients import (
    TileCells,
    compute_residuals,
    sum_per_word,
    compute_vector_gradients,
)

_FLOAT_PARTS_DTYPE = np.dtype(
    [("low", "<u4"), ("middle", "<u2"), ("high", "u1"), ("top", "u1")]
)


class TrainingPass(NamedTuple):
    """Make the update of ``iteration``, if it has a step, then sum the next batch's gradients.

    ``later_batch`` is the ``next_batch`` of the pass that follows. A pass may be made in waves over
    rising ranges of ``tiles``; the first makes the update, and the last completes the sums.
    """

    iteration: int
    step: float | None
    next_batch: BatchSampler | None
    measure_cost: bool
    later_batch: BatchSampler | None = None
    tiles: range = range(2**31)
    is_last_wave: bool = True


@dataclass
class Tile:
    """A tile's cells. ``left`` and ``right`` are places among its ``n_words`` words.

    There are few distinct counts, so ``weight`` and ``log_x`` are kept once per ``level``.
    """

    n_words: int
    left: np.ndarray
    right: np.ndarray
    draw_key: np.ndarray
    level: np.ndarray
    weight: np.ndarray
    log_x: np.ndarray

    def pack(self) -> bytes:
        """The tile as stored. ``left`` is sorted, so each word's number of cells stands for it."""
        left = np.bincount(self.left, minlength=self.n_words).astype(np.int32)
        right = self.right.astype(np.min_scalar_type(self.n_words))
        return _serialize(vars(self) | {"left": left, "right": right})

    @classmethod
    def unpack(cls, payload: pa.BinaryScalar) -> Tile:
        """The tile that was stored."""
        tile = cls(**_deserialize(payload))
        tile.left = np.repeat(np.arange(tile.n_words, dtype=np.int32), tile.left)
        return tile

    def drawn(self, batch: BatchSampler) -> np.ndarray:
        """Whether each cell is in a batch."""
        return is_sampled(self.draw_key.astype(np.int64), batch)

    def cells(self, chosen: np.ndarray) -> TileCells:
        """The cells at the given places."""
        level = self.level[chosen]
        return TileCells(
            self.left[chosen], self.right[chosen], self.weight[level], self.log_x[level]
        )


@dataclass
class ModelShard:
    """A part of the model.

    A route names a tile, the rows that it needs, and their places there. ``sums`` are those of the
    last pass, and ``columns`` whatever else the model has per word. ``wanted`` marks, by tile, the
    part of its route that takes part in a pass; without an entry, all of it does.
    """

    number: int
    columns: pa.Table
    vectors: np.ndarray
    biases: np.ndarray
    routes: list[tuple[int, np.ndarray, np.ndarray]]
    sums: dict[str, np.ndarray] = field(default_factory=dict)
    wanted: dict[int, np.ndarray] = field(default_factory=dict)
    first_loss: np.ndarray | None = None
    batch_sides: int = 0
    reports: list[dict[str, Any]] = field(default_factory=list)

    def routes_of(
        self, current: TrainingPass
    ) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """The routes to the tiles of one wave."""
        return [route for route in self.routes if route[0] in current.tiles]

    def parcel_for(self, tile: int) -> tuple:
        """A route's places, the part of it that is wanted, and that part's vectors and biases."""
        _, rows, places = self.routes[bisect_left(self.routes, tile, key=itemgetter(0))]
        chosen = self.wanted.get(tile, slice(None))
        return places, chosen, self.vectors[rows[chosen]], self.biases[rows[chosen]]


def pack_tile(rows: pa.Table) -> dict:
    """A tile's cells as one row, with the ``word_ids`` that they refer to by place."""
    ids, places = np.unique(
        [rows["i"].to_numpy(), rows["j"].to_numpy()], return_inverse=True
    )
    places = places.reshape(2, -1)
    # A fixed order makes every sum the same to the last bit, however the rows arrived.
    order = np.argsort(places[0] * len(ids) + places[1])
    rows = rows.take(order)
    _, examples, levels = np.unique(
        rows["x"].to_numpy(), return_index=True, return_inverse=True
    )
    tile = Tile(
        n_words=len(ids),
        left=places[0, order].astype(np.int32),
        right=places[1, order].astype(np.int32),
        draw_key=rows["draw_key"].to_numpy().astype(np.int32),
        level=levels.astype(np.min_scalar_type(len(examples))),
        weight=rows["weight"].to_numpy()[examples],
        log_x=rows["log_x"].to_numpy()[examples],
    )
    return {
        "tile": rows["tile"][:1],
        "word_ids": as_list_array(ids[None]),
        "payload": [tile.pack()],
    }


def pack_shard(words: pa.Table, needs: pa.Table, first: TrainingPass) -> dict | None:
    """Gather a shard of the model, note which tile needs which word where, and start a pass."""
    if not len(words):
        return None
    words = words.sort_by("word_id")
    found = pc.index_in(needs["word_id"], words["word_id"].combine_chunks())
    needs = needs.append_column("row", found).drop_null()
    tiles, rows, places = (needs[name].to_numpy() for name in ("tile", "row", "place"))
    shard = ModelShard(
        number=words["shard"][0].as_py(),
        columns=words.drop_columns(["vector", "bias"]),
        vectors=as_matrix(words["vector"]),
        biases=words["bias"].to_numpy(),
        routes=[
            (tile, rows[at], places[at]) for tile, at in group_indices_by_value(tiles)
        ],
    )
    return _start_pass(shard, first)


def resume_shard(stored: pa.RecordBatch, first: TrainingPass) -> dict:
    """Start a pass from a shard's stored state."""
    return _start_pass(ModelShard(**_deserialize(stored["payload"][0])), first)


def work_tile(packed: pa.Table, received: pa.Table, current: TrainingPass) -> dict:
    """Answer each shard's vectors with the sums for the same words. Pass a shard's state on."""
    if not len(received) or received["tile"][0].as_py() < 0:
        return table_to_columns(received)
    number = received["tile"][0].as_py()
    if not len(packed):
        raise RuntimeError(f"tile {number} was sent vectors, but its cells are missing")
    tile = Tile.unpack(packed["payload"][0])
    parcels, states = [], {}
    for payload in received["payload"]:
        parcel = _deserialize(payload)
        if isinstance(parcel, dict):
            states[parcel["number"]] = payload.as_py()
            parcel = ModelShard(**parcel).parcel_for(number)
        parcels.append(parcel)
    routes, chosen, sent_vectors, sent_biases = zip(*parcels)
    places = [route[part] for route, part in zip(routes, chosen)]
    vectors = np.zeros((tile.n_words, sent_vectors[0].shape[1]))
    biases = np.zeros(tile.n_words)
    present = np.zeros(tile.n_words, bool)
    for at, their_vectors, their_biases in zip(places, sent_vectors, sent_biases):
        vectors[at], biases[at] = their_vectors, their_biases
    present[np.concatenate(routes)] = True

    usable = present[tile.left] & present[tile.right]
    sums = _compute_tile_sums(tile, usable, vectors, biases, current)
    wanted = _batch_word_mask(tile, usable, current.later_batch)
    answers = [
        _serialize(({name: total[at] for name, total in sums.items()}, wanted[route]))
        for route, at in zip(routes, places)
    ]
    return {
        "tile": [number] * len(answers) + [-1 - shard for shard in states],
        "shard": [*received["shard"].to_pylist(), *states],
        "payload": [*answers, *states.values()],
    }


def gather_shard(
    received: pa.Table, current: TrainingPass, following: TrainingPass | None
) -> dict:
    """Add up the tiles' sums. Then start the following pass, or hand in state and reports."""
    by_tile = dict(zip(received["tile"].to_pylist(), received["payload"]))
    shard = ModelShard(**_deserialize(by_tile[min(by_tile)]))
    if not shard.sums:
        totals = ("n_cells", "loss", "n", "grad_bias")
        shard.sums = {name: np.zeros_like(shard.biases) for name in totals}
        shard.sums["grad"] = np.zeros_like(shard.vectors)
    for tile, rows, _ in shard.routes_of(current):
        sent = rows[shard.wanted.get(tile, slice(None))]
        parts, shard.wanted[tile] = _deserialize(by_tile[tile])
        for name, part in parts.items():
            shard.sums[name][sent] += part

    if current.is_last_wave:
        _record_losses(shard, current)
    if following:
        return _start_pass(shard, following)
    reports, shard.reports = shard.reports, []
    return {"payload": [_serialize(vars(shard))], "reports": [reports]}


def unpack_shard(stored: pa.RecordBatch) -> dict:
    """A stored shard's words as rows again, with their cells and losses."""
    shard = ModelShard(**_deserialize(stored["payload"][0]))
    fit = {
        "vector": as_list_array(shard.vectors),
        "bias": shard.biases,
        "n_cells": shard.sums["n_cells"].astype(np.int64),
        "loss_before": shard.first_loss,
        "loss": shard.sums["loss"],
    }
    return fit | table_to_columns(shard.columns)


def _record_losses(shard: ModelShard, current: TrainingPass) -> None:
    shard.reports.append(
        {
            "iteration": current.iteration,
            "batch_sides": shard.batch_sides,
            "sides": int(shard.sums["n_cells"].sum()),
            "loss": float(shard.sums["loss"].sum()),
            "finite": bool(
                np.isfinite(shard.vectors).all() and np.isfinite(shard.biases).all()
            ),
        }
    )
    if shard.first_loss is None:
        shard.first_loss = shard.sums["loss"]


def _apply_gradients(shard: ModelShard, current: TrainingPass) -> None:
    """Move each word against its mean gradient, unless frozen. That uses the sums up."""
    if current.step:
        shard.batch_sides = int(shard.sums["n"].sum())
        rate = current.step / np.maximum(shard.sums["n"], 1)
        rate[shard.columns["frozen"].to_numpy()] = 0
        shard.vectors = shard.vectors - rate[:, None] * shard.sums.pop("grad")
        shard.biases = shard.biases - rate * shard.sums.pop("grad_bias")
    shard.sums = {}
    if current.measure_cost:
        shard.wanted = {}


def _start_pass(shard: ModelShard, current: TrainingPass) -> dict:
    """Send the updated words to their tiles."""
    if current.tiles.start == 0:
        _apply_gradients(shard, current)
    sizes = {tile: len(rows) for tile, rows, _ in shard.routes_of(current)}
    host = max(sizes, key=sizes.get, default=-1 - shard.number)
    payloads = {
        tile: _serialize(shard.parcel_for(tile)) for tile in sizes if tile != host
    }
    payloads[host] = _serialize(vars(shard))
    return {
        "tile": list(payloads),
        "shard": [shard.number] * len(payloads),
        "payload": list(payloads.values()),
    }


def _compute_tile_sums(
    tile: Tile,
    usable: np.ndarray,
    vectors: np.ndarray,
    biases: np.ndarray,
    current: TrainingPass,
) -> dict[str, np.ndarray]:
    """Per word: number and gradient of its drawn cells, and if asked number and loss of all."""
    drawn = np.zeros_like(usable)
    if current.next_batch:
        drawn = usable & tile.drawn(current.next_batch)
    scored = np.flatnonzero(usable if current.measure_cost else drawn)
    cells = tile.cells(scored)
    residual = compute_residuals(cells, vectors, biases)
    slopes = cells.weight * residual
    sums = {}
    if current.measure_cost:
        sums["n_cells"] = sum_per_word(cells, None, tile.n_words)
        sums["loss"] = sum_per_word(cells, slopes * residual, tile.n_words)
    if current.next_batch:
        batch = tile.cells(np.flatnonzero(drawn))
        slopes = slopes[drawn[scored]]
        sums["n"] = sum_per_word(batch, None, tile.n_words)
        sums["grad"] = compute_vector_gradients(batch, slopes, vectors)
        sums["grad_bias"] = sum_per_word(batch, slopes, tile.n_words)
    return sums


def _batch_word_mask(
    tile: Tile, usable: np.ndarray, batch: BatchSampler | None
) -> np.ndarray:
    """Whether each word has a usable cell in a batch. Without a batch, no word is ruled out."""
    wanted = np.full(tile.n_words, batch is None)
    if batch:
        drawn = np.flatnonzero(usable & tile.drawn(batch))
        wanted[tile.left[drawn]] = wanted[tile.right[drawn]] = True
    return wanted


class _VectorPickler(pickle.Pickler):
    """Stores vectors in fewer bytes without loss. A shuffle's own codec gains nothing on them.

    The top byte of a number, its sign and most of its exponent, takes only a few values.
    """

    def persistent_id(self, value: Any) -> tuple | None:
        if not (
            isinstance(value, np.ndarray) and value.ndim == 2 and value.dtype == "<f8"
        ):
            return None
        numbers = np.ascontiguousarray(value).view(_FLOAT_PARTS_DTYPE)
        top = pa.compress(numbers["top"].copy().ravel().data, "zstd", asbytes=True)
        return *(numbers[name].copy() for name in _FLOAT_PARTS_DTYPE.names[:-1]), top


class _VectorUnpickler(pickle.Unpickler):
    def persistent_load(self, parts: tuple) -> np.ndarray:
        *lower, top = parts
        numbers = np.empty(lower[0].shape, _FLOAT_PARTS_DTYPE)
        top = np.frombuffer(pa.decompress(top, numbers.size, "zstd"), np.uint8)
        for name, part in zip(
            _FLOAT_PARTS_DTYPE.names, (*lower, top.reshape(numbers.shape))
        ):
            numbers[name] = part
        return numbers.view("<f8")


def _serialize(arrays: Any) -> bytes:
    packed = io.BytesIO()
    _VectorPickler(packed, pickle.HIGHEST_PROTOCOL).dump(arrays)
    return packed.getvalue()


def _deserialize(payload: pa.BinaryScalar) -> Any:
    return _VectorUnpickler(pa.BufferReader(payload.as_buffer())).load()
