"""Tile partitioning that co-locates matrix cells with their word vectors.

Joining a model onto the cells would shuffle two vectors per cell and cause skew by sending all
cells of a frequent word to one task. Instead, words are hashed into ``side`` buckets, and a tile
holds the cells for a pair of buckets. Each vector is shuffled once to each tile that needs it,
which is at most ``side`` tiles regardless of the word's cell count, and the cells of a frequent
word are spread across all of them. The model is never collected or broadcast.

In a sparse matrix, this grid layout shuffles a rare word's vector almost once per cell. In that
case a tile may be a *strip* instead: all cells whose larger id falls in one bucket. When ids are
ordered by frequency, all cells pairing a word with a more frequent one then share a tile. The
layout that shuffles fewer vectors is chosen.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from copy import copy
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.operators.matrix import weight_cells, filter_well_formed_cells
from wordloom.plans.parallel import core_count
from wordloom.plans.tiles import Kernel, apply_to_tiles
from wordloom.settings import TrainingSettings

MAX_TILE_CELLS = 4_000_000
MAX_TILE_COMPONENTS = 20_000_000
MIN_TILE_CELLS = 5_000
WAVE_BYTES_PER_CORE = 2**27
# Each wave carries the partial sums forward, which only pays off if it shuffles several model copies.
MIN_WAVE_COPIES = 4
# The strip layout is not considered for a small model or a dense matrix.
MIN_STRIP_WORDS = 2**13
MAX_STRIP_CELLS_PER_WORD = 64
STRIP_ATTEMPTS = 5


def choose_grid_size(
    n_cells: int, n_words: int, max_tile_words: int, cores: int
) -> int:
    """Return the smallest even bucket count for which tiles fit in memory and all cores are used."""

    def side_for_tiles(n_tiles: float) -> float:
        return math.sqrt(2 * n_tiles)

    side_for_cells = side_for_tiles(n_cells / MAX_TILE_CELLS)
    # A tile needs at most the words in its two buckets, and at most two words per cell.
    side_for_words = min(
        2 * n_words / max_tile_words, side_for_tiles(2 * n_cells / max_tile_words)
    )
    side_for_cores = side_for_tiles(min(cores, n_cells / MIN_TILE_CELLS))
    return 2 * max(
        math.ceil(max(side_for_cells, side_for_words, side_for_cores) / 2), 1
    )


def split_into_waves(
    n_tiles: int, vector_bytes: int, model_bytes: int, cores: int
) -> list[range]:
    """Split the tiles into ranges to process sequentially, each with at least one tile per core."""
    wave_bytes = max(WAVE_BYTES_PER_CORE * cores, MIN_WAVE_COPIES * model_bytes)
    n_waves = max(min(vector_bytes // wave_bytes, n_tiles // cores), 1)
    return [
        range(*bounds)
        for bounds in pairwise(n_tiles * n // n_waves for n in range(n_waves + 1))
    ]


class TiledMatrix:
    """The well-formed cells of a matrix, weighted and partitioned into tiles.

    ``cells`` is scanned more than once, so it should be materialized. Passing ``size``, the
    approximate cell and word counts, saves one scan. Cells with a word missing from a model are
    ignored when that model is applied. ``vector_bytes`` is an upper bound on the vector data that
    one ``apply`` call shuffles to all tiles. When it is large, ``waves`` splits the tiles into
    batches so that only part of that data has to be on disk at a time.
    """

    def __init__(
        self,
        cells: DataFrame,
        settings: TrainingSettings = TrainingSettings(),
        size: tuple[int, int] | None = None,
    ):
        cells, cores = filter_well_formed_cells(cells), core_count(cells.sparkSession)
        word_count_sql = "approx_count_distinct(i, 0.2) + approx_count_distinct(j, 0.2)"
        n_cells, n_words = size or cells.selectExpr("count(*)", word_count_sql).first()
        self.max_tile_words = MAX_TILE_COMPONENTS // settings.vector_size
        self.side = side = choose_grid_size(
            n_cells, n_words, self.max_tile_words, cores
        )
        self.n_tiles = side * side // 2
        tile_sql = _grid_tile_sql(side)
        n_vectors = min(n_words * side, 2 * n_cells)
        strip_layout = self._better_strips(cells, n_cells, n_words, cores)
        self.has_strips = strip_layout is not None
        if strip_layout:
            self.n_tiles, n_vectors = strip_layout
            self.side, tile_sql = self.n_tiles, _strip_tile_sql(self.n_tiles)
        self.vector_bytes = n_vectors * settings.vector_size * 8
        model_bytes = n_words * settings.vector_size * 8
        self.waves = split_into_waves(
            self.n_tiles, self.vector_bytes, model_bytes, cores
        )
        tiled = self.partition(cells.selectExpr(tile_sql, "i", "j", "x"), "tile")
        self.cells = weight_cells(tiled, settings.weighting)

    def apply(
        self, model: DataFrame, kernel: Kernel, ddl: str, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Run a kernel on each tile's cells together with the model's rows for their words."""
        # x > 0 always holds. Referencing x prevents column pruning, so both uses share one shuffle.
        word_ids_sql = "explode(if(x > 0, array(i, j), NULL)) AS word_id"
        tile_words = self.cells.selectExpr("tile", word_ids_sql).distinct()
        # Re-alias the columns to avoid ambiguous references, since they are derived from the cells.
        model_rows = (
            tile_words.toDF("tile", "word_id").hint("merge").join(model, "word_id")
        )
        model_rows = model_rows.select("tile", "word_id", "vector", "bias", *keep)
        return apply_to_tiles(
            self.cells, self.partition(model_rows, "tile"), ["tile"], kernel, ddl
        )

    def part(self, wave: range) -> TiledMatrix:
        """Return a copy of this matrix restricted to the cells of one wave."""
        subset = copy(self)
        subset.cells = self.cells.where(f"tile >= {wave.start} AND tile < {wave.stop}")
        return subset

    def partition(self, df: DataFrame, number: str) -> DataFrame:
        """Repartition evenly by tile or shard id; hashing so few keys would leave some tasks idle.

        Each tile gets its own partition, because a task with many tiles would spill to disk while
        sorting their vectors.
        """
        return df.repartitionById(self.n_tiles, number)

    def shard_count(self, n_words: int) -> int:
        """Return the number of shards to aggregate partial sums in.

        Each shard lies within one bucket and receives about as many sums as a tile has words.
        """
        if self.has_strips:
            return self.side * (2 * n_words // (self.side * self.max_tile_words) + 1)
        return self.side * (n_words // self.max_tile_words + 1)

    def _better_strips(
        self, cells: DataFrame, n_cells: int, n_words: int, cores: int
    ) -> tuple[int, int] | None:
        """Return the strip and vector counts of a strip layout that beats the grid, or ``None``.

        The strips must fit in memory and need fewer vectors than the grid. Both are measured on
        the data, because they depend on how the word ids are assigned.
        """
        if (
            n_words < MIN_STRIP_WORDS
            or not 0 < n_cells <= MAX_STRIP_CELLS_PER_WORD * n_words
        ):
            return None
        n_grid_vectors, _ = self._load(cells, _grid_tile_sql(self.side))
        n_strips = 1
        load_factor = max(n_cells / MAX_TILE_CELLS, 2 * n_words / self.max_tile_words)
        for _ in range(STRIP_ATTEMPTS):
            n_strips = cores * math.ceil(1.1 * n_strips * load_factor / cores)
            n_vectors, load_factor = self._load(cells, _strip_tile_sql(n_strips))
            if n_vectors >= n_grid_vectors:
                break
            if load_factor <= 1:
                return n_strips, n_vectors
        return None

    def _load(self, cells: DataFrame, tile: str) -> tuple[int, float]:
        """Estimate the total number of vectors the tiles need and the fullest tile's load factor."""
        grouped = cells.selectExpr(tile, "explode(array(i, j)) AS word_id").groupBy(
            "tile"
        )
        tile_sizes = grouped.agg(F.count("*"), F.approx_count_distinct("word_id"))
        load_factor_sql = (
            f"greatest(ends / {2 * MAX_TILE_CELLS}, words / {self.max_tile_words})"
        )
        agg_exprs = "coalesce(sum(words), 0)", f"coalesce(max({load_factor_sql}), 0)"
        return tile_sizes.toDF("tile", "ends", "words").selectExpr(*agg_exprs).first()


def _grid_tile_sql(side: int) -> str:
    buckets = f"pmod(xxhash64(i), {side}), pmod(xxhash64(j), {side})"
    high = f"greatest({buckets})"
    low = f"least({buckets})"
    # A diagonal block (both ids in one bucket) fills only half a tile, so two of them share one.
    return f"""int(if({high} = {low},
        {side * (side - 1) // 2} + {low} div 2,
        {high} * ({high} - 1) div 2 + {low})) AS tile"""


def _strip_tile_sql(count: int) -> str:
    return f"int(pmod(xxhash64(i), {count})) AS tile"
