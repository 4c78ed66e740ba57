"""Similarity search that scores words against probes in tiles of bounded size.

A probe is a query vector, ``unit``, with a ``target`` distance. A word's score is the absolute
difference between that target and its cosine distance from the probe, rounded to 9 decimals; with
a target of 0 it is the distance itself. Lower is better, and ties go to the smaller ``word_id``.

Probes and words are each hash-partitioned into shards, and a tile multiplies one probe shard by
one word shard. Neither side is broadcast, and only the matches a tile selects are emitted as rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.vectors import is_nonzero_vector, unit_vector
from wordloom.kernels.search import best_in_tile, matches_in_tile
from wordloom.operators.model import filter_valid_records
from wordloom.plans.parallel import core_count, repartition_if_few_files, task_count
from wordloom.plans.scratch import materialize_with_count
from wordloom.plans.tiles import Kernel, apply_to_tiles, columns_to_ddl
from wordloom.settings import VECTOR_SIZE

WORDS_PER_TILE = 8192
PROBES_PER_TILE = 8192
# A tile that returns all its scores must also hold them in memory, so it has lower limits.
PROBES_PER_LISTING = 512
SCORES_PER_LISTING = 2**18

_PROBE_DEFAULTS = {
    "target": "0D",
    "excluded": "cast(array() AS array<bigint>)",
    "rival_id": "bigint(NULL)",
    "rival_score": "double(NULL)",
}


@dataclass(frozen=True)
class UnitVectors:
    """Words with a usable vector, L2-normalized in the ``unit`` column.

    ``by`` names the columns that identify the model when one table holds several.
    """

    words: DataFrame
    count: int
    by: tuple[str, ...] = ()


def directions(
    model: DataFrame, size: int = VECTOR_SIZE, by: Sequence[str] = ()
) -> UnitVectors:
    """Normalize a model's valid, nonzero vectors to unit length. Biases are ignored."""
    vectors = repartition_if_few_files(
        model.select(*by, "word_id", "word", "vector"), "word_id"
    )
    valid = filter_valid_records(vectors, size).where(is_nonzero_vector("vector"))
    normalized = valid.withColumn("unit", unit_vector("vector")).drop("vector")
    return UnitVectors(*materialize_with_count(normalized), tuple(by))


@dataclass(frozen=True)
class SimilaritySearch:
    """Scores every probe against every candidate that has the same values in ``by``.

    ``probes`` has ``unit`` and the key columns ``keys``. ``candidates`` has ``word_id``, ``unit``
    and a ``label`` to report. The shard counts are SQL expressions over the ``by`` columns.
    """

    probes: DataFrame
    keys: Sequence[str]
    candidates: DataFrame
    by: Sequence[str]
    probe_shards: str
    candidate_shards: str

    @classmethod
    def exhaustive(
        cls,
        probes: DataFrame,
        keys: Sequence[str],
        unit_vectors: UnitVectors,
        label: str = "word",
        listing: bool = False,
    ) -> SimilaritySearch:
        """Build a brute-force search over a whole vocabulary. The cost is O(probes * words).

        ``listing`` makes the tiles small enough to return every score.
        """
        probes, n_probes = materialize_with_count(probes)
        probes_per_tile = PROBES_PER_LISTING if listing else PROBES_PER_TILE
        probe_shards = max(math.ceil(n_probes / probes_per_tile), 1)
        shards_for_cores = core_count(probes.sparkSession) / probe_shards
        shards_for_scores = (
            unit_vectors.count * n_probes / probe_shards / SCORES_PER_LISTING
            if listing
            else 0
        )
        word_shards = math.ceil(
            max(
                unit_vectors.count / WORDS_PER_TILE, shards_for_cores, shards_for_scores
            )
        )
        candidates = unit_vectors.words.selectExpr(
            *unit_vectors.by, "word_id", "unit", f"{label} AS label"
        )
        return cls(
            probes,
            [*unit_vectors.by, *keys],
            candidates,
            unit_vectors.by,
            str(probe_shards),
            str(word_shards),
        )

    def best(self, k: int) -> DataFrame:
        """Return each probe's top ``k`` matches as the sorted array ``best``, and ``ahead``.

        A probe may list ids to skip in ``excluded``. If it specifies a word with ``rival_id`` and
        ``rival_score``, ``ahead`` is that word's rank, computed by counting rather than sorting.
        """
        ddl = f"best array<struct<{self._match_columns()}>>, ahead bigint"
        tile_results = self._apply(list(_PROBE_DEFAULTS), best_in_tile, ddl, k=k)
        # Each probe aggregates only the top k matches per tile, not all candidates.
        return tile_results.groupBy(*self.keys).agg(
            F.expr(f"slice(sort_array(flatten(collect_list(best))), 1, {k}) AS best"),
            F.expr("sum(ahead) AS ahead"),
        )

    def ranked(self, k: int) -> DataFrame:
        """Return the top ``k`` matches as rows: ``place``, ``score``, ``word_id`` and ``label``."""
        matches = self.best(k).selectExpr(
            *self.keys, "posexplode(best) AS (place, match)"
        )
        return matches.selectExpr(*self.keys, "place", "match.*")

    def within(self, max_score: float = math.inf) -> DataFrame:
        """Return ``score``, ``word_id`` and ``label`` of matches scoring at most ``max_score``."""
        return self._apply(
            ["target"], matches_in_tile, self._match_columns(), max_score=max_score
        )

    def _match_columns(self) -> str:
        return f"score double, {columns_to_ddl(self.candidates, ['word_id', 'label'])}"

    def _apply(
        self, input_cols: list[str], kernel: Kernel, ddl: str, **options: float
    ) -> DataFrame:
        probe_cols = self.probes.columns
        probes = self.probes.selectExpr(
            *dict.fromkeys([*self.by, *self.keys, "unit"]),
            *(
                name if name in probe_cols else f"{_PROBE_DEFAULTS[name]} AS {name}"
                for name in input_cols
            ),
            f"pmod(hash({', '.join(self.keys)}), {self.probe_shards}) AS probe_shard",
            f"explode(sequence(0, {self.candidate_shards} - 1)) AS word_shard",
        )
        # Re-alias the columns to avoid ambiguous references when both sides come from one table.
        candidates = self.candidates.toDF(*self.candidates.columns).selectExpr(
            "*",
            f"explode(sequence(0, {self.probe_shards} - 1)) AS probe_shard",
            f"pmod(hash(word_id), {self.candidate_shards}) AS word_shard",
        )
        tile_keys = [*self.by, "probe_shard", "word_shard"]
        # Fix the partition count: the data is small but compute-heavy and must not be coalesced.
        n_partitions = task_count(probes.sparkSession)
        partitioned = [
            df.repartition(n_partitions, *tile_keys) for df in (probes, candidates)
        ]
        ddl = f"{columns_to_ddl(probes, self.keys)}, {ddl}"
        return apply_to_tiles(*partitioned, tile_keys, kernel, ddl, **options)
