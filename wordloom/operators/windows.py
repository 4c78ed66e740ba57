"""Sliding windows over token sequences, and the context pairs within them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.kernels.runs import join_runs, pack_runs
from wordloom.plans.parallel import core_count
from wordloom.plans.scratch import Scratch, materialize
from wordloom.plans.tiles import apply_to_batches, columns_to_ddl
from wordloom.settings import WINDOW_SIZE, require

BLOCK_TOKENS = 4096
TOKENS_PER_SORT = 2**22


@dataclass(frozen=True)
class Windowing:
    """Configuration for sliding windows over token sequences.

    ``within`` names the columns that identify a sequence, such as a document id; windows never
    span sequences. If ``keep_tail`` is set, the partial windows at the end of a sequence are kept;
    otherwise they are dropped. ``length`` optionally names a column with the sequence's token
    count, which lets most short sequences skip the shuffle.
    """

    size: int = WINDOW_SIZE
    within: tuple[str, ...] = ()
    keep_tail: bool = False
    length: str | None = None

    def __post_init__(self) -> None:
        require(self.size >= 2, "a window holds at least 2 tokens")


def sliding_windows(
    tokens: DataFrame,
    windowing: Windowing = Windowing(),
    value: str = "token",
    keep: Sequence[str] = (),
    scattered: int = 0,
) -> DataFrame:
    """Return each window's ``position``, first value (``anchor``) and ``following`` values.

    ``tokens`` must have a contiguous ``position`` within each sequence. The ``within`` columns and
    the first token's ``keep`` columns are passed through.

    Consecutive tokens in a partition are packed into runs of bounded length, and windows inside a
    run are computed as array slices. Only the few tokens at run boundaries are shuffled, to build
    the windows that span runs. The result does not depend on input order. If a join has reordered
    the tokens, pass the token count as ``scattered`` to merge the fragmented runs first.
    """
    runs = _materialize_runs(tokens, windowing, value, keep, scattered)
    inner_df = runs.selectExpr(
        "*",
        f"explode({_index_range_sql('0', _inner_window_count_sql(windowing))}) AS at",
    )
    following_sql = f"slice(anchor, at + 2, {windowing.size - 1}) AS following"
    inner_df = inner_df.selectExpr(
        *windowing.within, *_token_at_index_sql(keep), following_sql
    )
    return inner_df.unionByName(
        _build_boundary_windows(_get_boundary_tokens(runs, windowing, keep), windowing)
    )


def build_window_chunks(
    tokens: DataFrame,
    windowing: Windowing = Windowing(),
    value: str = "token",
    keep: Sequence[str] = (),
    scattered: int = 0,
) -> DataFrame:
    """Return the same windows as ``sliding_windows``, packed into chunks and without positions.

    Each of the first ``n_anchors`` values in ``stretch`` starts a window covering up to ``reach``
    following values. The ``keep`` columns are arrays with one element per anchor.
    """
    runs = _materialize_runs(tokens, windowing, value, keep, scattered)
    inner_df = runs.selectExpr(
        "anchor AS stretch", f"{_inner_window_count_sql(windowing)} AS n_anchors", *keep
    )
    boundary_df = _build_boundary_windows(
        _get_boundary_tokens(runs, windowing, keep), windowing
    ).selectExpr(
        "array(anchor) || following", "1", *(f"array({name})" for name in keep)
    )
    chunks = inner_df.where("n_anchors > 0").union(boundary_df)
    return chunks.withColumn("reach", F.lit(windowing.size - 1))


def explode_window_chunks(chunks: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode chunks into one row per window: ``keep`` columns, ``anchor`` and ``following``."""
    window_starts = chunks.selectExpr(
        "*", f"explode({_index_range_sql('0', 'n_anchors')}) AS at"
    )
    return window_starts.selectExpr(
        *(f"{name}[at] AS {name}" for name in keep),
        "stretch[at] AS anchor",
        "slice(stretch, at + 2, reach) AS following",
    )


def _materialize_runs(
    tokens: DataFrame,
    windowing: Windowing,
    value: str,
    keep: Sequence[str],
    scattered: int,
) -> DataFrame:
    """Pack tokens into runs, materialized because run boundaries depend on the partitioning."""
    within = windowing.within
    keys = (*within, windowing.length) if windowing.length else within
    tokens = tokens.selectExpr(*keys, "position", f"{value} AS anchor", *keep)
    schema_df = tokens.withColumns({name: F.array(name) for name in ("anchor", *keep)})
    options = {
        "ddl": columns_to_ddl(schema_df, schema_df.columns),
        "keys": keys,
        "longest": BLOCK_TOKENS,
    }
    runs = apply_to_batches(tokens, pack_runs, **options)
    if not scattered:
        return materialize(runs)
    # A lookup join does not shuffle frequent words, so most tokens are still in long runs here.
    n_tasks = max(core_count(tokens.sparkSession), scattered // TOKENS_PER_SORT)
    fragments = runs.repartition(
        n_tasks, *within, F.expr(f"position div {BLOCK_TOKENS}")
    )
    fragments = fragments.sortWithinPartitions(*within, "position")
    return Scratch().materialize(apply_to_batches(fragments, join_runs, **options))


def _get_boundary_tokens(
    runs: DataFrame, windowing: Windowing, keep: Sequence[str]
) -> DataFrame:
    """Return the leading and trailing tokens of each run that covers only part of its sequence."""
    context_size = windowing.size - 1
    tail_start = f"greatest(size(anchor) - {context_size}, 0)"
    head_indices = _index_range_sql(
        "0", f"if(position = 0, 0, least({tail_start}, {context_size}))"
    )
    partial_runs = runs.where(f"NOT ({_is_full_sequence_sql(windowing)})")
    boundary_df = partial_runs.selectExpr(
        "*",
        f"explode({head_indices} || {_index_range_sql(tail_start, 'size(anchor)')}) AS at",
    )
    entry_sql = f"struct({', '.join(_token_at_index_sql(keep))}, at >= {tail_start} AS leaves_run) AS entry"
    return boundary_df.selectExpr(*windowing.within, entry_sql)


def _is_full_sequence_sql(windowing: Windowing) -> str:
    return f"size(anchor) = {windowing.length}" if windowing.length else "false"


def _inner_window_count_sql(windowing: Windowing) -> str:
    has_tail = f"{_is_full_sequence_sql(windowing)} AND {windowing.keep_tail}"
    return f"size(anchor) - if({has_tail}, 0, {windowing.size - 1})"


def _token_at_index_sql(keep: Sequence[str]) -> list[str]:
    return [
        "position + at AS position",
        *(f"{name}[at] AS {name}" for name in ("anchor", *keep)),
    ]


def _index_range_sql(start: str, stop: str) -> str:
    return f"if({start} < {stop}, sequence({start}, {stop} - 1), array())"


def _build_boundary_windows(
    boundary_tokens: DataFrame, windowing: Windowing
) -> DataFrame:
    """Build the windows that extend past the end of their run, from the boundary tokens.

    Tokens are grouped into blocks by position, and the first few of each block are replicated to
    the previous block. This keeps groups small and ensures every window fits in a single group.
    """
    context_size = windowing.size - 1
    within = windowing.within
    block_size = max(BLOCK_TOKENS, context_size)
    block_id = f"entry.position div {block_size}"
    is_overlap = f"entry.position % {block_size} < {context_size} AND {block_id} > 0"
    block_ids = (
        f"if({is_overlap}, array({block_id} - 1, {block_id}), array({block_id}))"
    )
    grouped = (
        boundary_tokens.withColumn("block", F.expr(f"explode({block_ids})"))
        .groupBy(*within, "block")
        .agg(F.expr("sort_array(collect_list(entry)) AS entries"))
        .withColumn("items", F.col("entries.anchor"))
    )
    window_starts = grouped.selectExpr(
        *within, "block", "items", "posexplode(entries) AS (at, entry)"
    )
    window_starts = window_starts.where(f"entry.leaves_run AND {block_id} = block")
    if not windowing.keep_tail:
        window_starts = window_starts.where(f"at + {context_size} < size(items)")
    following_sql = f"slice(items, at + 2, {context_size}) AS following"
    return window_starts.selectExpr(*within, "entry.*", following_sql).drop(
        "leaves_run"
    )


def context_pairs(windows: DataFrame) -> DataFrame:
    """Pair each window's ``anchor`` with every following ``context``, ``gap`` tokens in between.

    Pairs of equal values and pairs containing a null are dropped.
    """
    passthrough_cols = [column for column in windows.columns if column != "following"]
    # Plain posexplode makes Spark build each array twice more, to check that it is not empty.
    pairs = windows.selectExpr(
        *passthrough_cols, "posexplode_outer(following) AS (gap, context)"
    )
    return pairs.where("anchor != context")
