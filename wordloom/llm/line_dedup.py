"""Near-duplicate line removal using an exact set-similarity join.

The join is PPJoin (Xiao, Wang, Lin and Yu, 2008). When the tokens of every line are sorted in one
global order, rarest first, two similar lines must share a token in their *prefixes* (their first
few tokens). Lines are joined on prefix tokens, pruned by length, positional and bitmap filters
(Sandes, Teodoro and Melo, 2020), and then verified against their actual tokens. None of the
filters produces false negatives.

Only built-in Spark functions are used, so no rows are serialized to Python.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.functions.numbers import keyed_uniform
from wordloom.llm.documents import (
    apply_text_edits,
    deduplicate_by_doc_id,
    let,
    select_texts,
)
from wordloom.plans.lookup import Lookup
from wordloom.plans.scratch import Scratch, materialize, store

MAX_COUNTERS = 2**20

_COUNTERS_PER_DOCUMENT = 16
_CHUNK_TOKENS = 16
_CHUNKED_TOKENS = 512
_LEVEL_BITS = 6
_DETECTION_SAMPLE_FRACTION = 1 / 8
_BITMAP_COLUMNS = ("bitmap_0", "bitmap_1")
_LINE_COLUMNS = ("doc_id", "line_no", "size", *_BITMAP_COLUMNS)
_PAIR_COLUMNS = ("doc_id", "line_no", "other_doc_id", "other_line_no")
_TOTAL_SIZE_SQL = "bigint(size) + other_size AS total"
_OTHER_IS_EARLIER_SQL = (
    "(other_doc_id < doc_id OR other_doc_id = doc_id AND other_line_no < line_no)"
)


def remove_similar_lines(
    docs: DataFrame, threshold: float = 0.8, waves: int = 2
) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line in the corpus.

    Lines are split on line feeds and ordered by ``doc_id``, then by position in the document. A
    line's tokens are its distinct lowercased runs of characters other than space, tab and
    carriage return. Two lines match if the Jaccard similarity of their tokens is at least
    ``threshold``. A line is removed if it matches any earlier input line, even one that is itself
    removed. The join runs in ``waves`` sequential passes, which divides its peak disk usage by
    that number.

    Blank lines and null or empty texts are always preserved. A document whose lines are all
    removed is kept with an empty text. There is no limit on line or text length. ``n_chars`` is
    updated, other columns pass through regardless of their names, and empty input produces empty
    output. Rows with a null or duplicate ``doc_id`` are handled by
    ``documents.deduplicate_by_doc_id``.
    """
    if not 0 < threshold <= 1 or waves < 1:
        raise ValueError("threshold must lie in (0, 1], and waves must be positive")
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    docs = deduplicate_by_doc_id(docs)
    texts = select_texts(docs)
    with Scratch() as scratch:
        lines = _build_distinct_lines(texts, min_jaccard, scratch)
        leader_matches = _verify_candidates(
            [_generate_leader_pairs(lines, min_jaccard)], texts, min_jaccard, scratch
        )
        known_duplicates = leader_matches.withColumn("settled", F.lit(True))
        lines = lines.join(known_duplicates, ["doc_id", "line_no"], "left").fillna(
            {"settled": False}
        )
        candidates = [
            _generate_prefix_pairs(lines, min_jaccard, wave, waves)
            for wave in range(waves)
        ]
        prefix_matches = _verify_candidates(candidates, texts, min_jaccard, scratch)
        retained_lines = lines.where("NOT settled").join(
            prefix_matches, ["doc_id", "line_no"], "left_anti"
        )
        retained_lines = store(
            retained_lines.groupBy("doc_id").agg(
                F.collect_list("line_no").alias("kept")
            )
        )
    return apply_text_edits(docs, retained_lines, _filter_lines)


def _normalize_line(line: Column) -> Column:
    """Lowercase a line and replace tabs and carriage returns with spaces.

    Checking for those characters first is faster than replacing unconditionally.
    """
    replaced = reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(" ")), "\t\r", line
    )
    return F.lower(
        F.when(line.contains("\t") | line.contains("\r"), replaced).otherwise(line)
    )


def _token_set(line: Column) -> Column:
    """Return the distinct tokens of a line.

    Splitting on a single literal character avoids a regex, but leaves empty tokens to remove.
    """
    return F.array_except(F.split(_normalize_line(line), " "), F.array(F.lit("")))


def _is_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(" \t\r")) == ""


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Return each non-blank line's ``digest`` and the ``hashes`` of its distinct tokens."""
    lines = texts.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    hashes = F.transform(_token_set(F.col("line")), lambda token: F.hash(token))
    return lines.where(~_is_blank(F.col("line"))).select(
        "doc_id", "line_no", F.xxhash64("line").alias("digest"), hashes.alias("hashes")
    )


def _build_token_frequency_sketch(
    hashed_lines: DataFrame, n_counters: int
) -> DataFrame:
    """Return a single row with an array of log-scaled token frequencies, one per hash bucket.

    Collisions overestimate a token's frequency, which costs time but never loses a match.
    Each frequency level is stored in the high bits of an integer.
    """
    token_hits = hashed_lines.select(F.explode_outer("hashes").alias("token"))
    # Aggregate before the union so tokens stay in one codegen stage and are never materialized.
    token_hits = token_hits.groupBy(
        F.expr(f"coalesce(token, 0) & {n_counters - 1} AS id")
    ).count()
    all_counters = hashed_lines.sparkSession.range(n_counters).selectExpr(
        "id", "1L AS count"
    )
    counts = (
        token_hits.union(all_counters).groupBy("id").agg(F.sum("count").alias("count"))
    )
    sorted_entries_sql = (
        "sort_array(collect_list(id * 64 + least(int(1.5 * log2(count)), 63)))"
    )
    level_sql = f"shiftleft(int(entry % 64) - 32, {32 - _LEVEL_BITS})"
    return counts.selectExpr(
        f"transform({sorted_entries_sql}, entry -> {level_sql}) AS levels"
    )


def _build_distinct_lines(
    texts: DataFrame, min_jaccard: Fraction, scratch: Scratch
) -> DataFrame:
    """Count tokens, sort each line's tokens by frequency, and store one row per distinct line.

    Counting and sorting both read the hashed tokens, so they are persisted. Spark's cache copies
    arrays whole, whereas Parquet would encode every element, and partitions lost with an executor
    are recomputed from the texts.
    """
    n_counters = min(_COUNTERS_PER_DOCUMENT << texts.count().bit_length(), MAX_COUNTERS)
    hashed_lines = _hash_lines(texts).persist(StorageLevel.DISK_ONLY)
    try:
        frequency_sketch = scratch.store(
            _build_token_frequency_sketch(hashed_lines, n_counters)
        )
        lines = _with_prefixes(
            _deduplicate_exact_lines(hashed_lines),
            frequency_sketch,
            n_counters,
            min_jaccard,
        )
        return scratch.store(
            _with_bitmaps(lines).select(*_LINE_COLUMNS, "prefix", "suffix")
        )
    finally:
        hashed_lines.unpersist()


def _deduplicate_exact_lines(hashed_lines: DataFrame) -> DataFrame:
    """Keep the first occurrence of each line. Each task shuffles at most one copy of a line."""
    lines = hashed_lines.withColumns(
        {"size": F.size("hashes"), "checksum": F.xxhash64("hashes")}
    )
    dedup_window = Window.partitionBy("digest", "size", "checksum").orderBy(
        "doc_id", "line_no"
    )
    return (
        lines.withColumn("copy", F.row_number().over(dedup_window))
        .where("copy = 1")
        .drop("copy")
    )


def _with_prefixes(
    lines: DataFrame,
    frequency_sketch: DataFrame,
    n_counters: int,
    min_jaccard: Fraction,
) -> DataFrame:
    """Add the keys of a line's rarest tokens as ``prefix``, and a hash of the rest as ``suffix``.

    A token's key is its frequency level followed by its hash. Key collisions only add candidates,
    because a line's tokens are deduplicated before they are hashed.
    """
    # Coalesce makes the elements non-nullable, so Spark sorts them as primitive integers.
    level_sql = f"coalesce(get(levels, token & {n_counters - 1}), 0)"
    key_sql = f"{level_sql} | shiftrightunsigned(token, {_LEVEL_BITS})"
    sorted_keys_sql = f"sort_array(transform(hashes, token -> {key_sql}))"
    keyed_lines = lines.withColumn("levels", frequency_sketch.scalar()).withColumn(
        "keys", F.expr(sorted_keys_sql)
    )
    # A matching line lacks at most this many tokens, so it must share one from any longer prefix.
    max_missing_sql = f"int(size * {min_jaccard.denominator - min_jaccard.numerator}L div {min_jaccard.denominator})"
    return keyed_lines.selectExpr(
        *lines.columns,
        f"slice(keys, 1, {max_missing_sql} + 1) AS prefix",
        f"hash(slice(keys, {max_missing_sql} + 2, size)) AS suffix",
    )


def _with_bitmaps(lines: DataFrame) -> DataFrame:
    """Replace each line's ``hashes`` with a 128-bit bitmap in which every token toggles one bit.

    Spark interprets higher-order functions but generates code for plain expressions, which is
    several times faster, so tokens are processed in unrolled chunks. Each chunk row repeats the
    line's prefix, so the tail of a very long line is cheaper to process with ``aggregate``.
    """

    def xor_bits_sql(tokens: list[str], word_index: int) -> str:
        """Build the XOR for one bitmap word. A hash's top bit picks the word, its low bits the bit."""
        bits = (
            f"shiftleft(bigint(shiftrightunsigned({t}, 31) ^ {word_index}), {t})"
            for t in tokens
        )
        return " ^ ".join(f"coalesce({bit}, 0L)" for bit in bits)

    group_columns = [name for name in lines.columns if name != "hashes"]
    tail_sql = f"if(size > {_CHUNKED_TOKENS}, slice(hashes, {_CHUNKED_TOKENS + 1}, size), array())"
    tail_bitmaps = {
        f"far_{name}": F.expr(
            f"aggregate({tail_sql}, 0L, (bits, t) -> bits ^ {xor_bits_sql(['t'], word_index)})"
        )
        for word_index, name in enumerate(_BITMAP_COLUMNS)
    }
    chunk_starts_sql = f"explode_outer(sequence(0, least(size, {_CHUNKED_TOKENS - 1}), {_CHUNK_TOKENS}))"
    chunks = lines.withColumns(tail_bitmaps).withColumn(
        "start", F.expr(chunk_starts_sql)
    )
    chunk_tokens = [f"get(hashes, start + {i})" for i in range(_CHUNK_TOKENS)]
    bitmaps = (
        F.expr(
            f"bit_xor({xor_bits_sql(chunk_tokens, word_index)}) ^ far_{name} AS {name}"
        )
        for word_index, name in enumerate(_BITMAP_COLUMNS)
    )
    return chunks.groupBy(*group_columns, *tail_bitmaps).agg(*bitmaps)


def _generate_leader_pairs(lines: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Pair each line with the earliest line (the *leader*) of every hot block it belongs to.

    The blocking key, ``family``, hashes two adjacent prefix tokens, or the last prefix token and
    the suffix. One match is enough to remove a line, so a large cluster of near-duplicates is
    resolved here with a few pairs per member, and only its unmatched lines probe the full join.
    Hot keys are detected on a sample of the lines; any that are missed fall back to the full join.
    """

    def with_blocking_keys(df: DataFrame) -> DataFrame:
        prefix_tokens = df.selectExpr("*", "posexplode(prefix) AS (position, token)")
        blocking_key_sql = (
            "xxhash64(token, coalesce(get(prefix, position + 1), suffix)) AS family"
        )
        return prefix_tokens.selectExpr(*_LINE_COLUMNS, blocking_key_sql)

    sampled = with_blocking_keys(
        lines.where(keyed_uniform("doc_id", "line_no") < _DETECTION_SAMPLE_FRACTION)
    )
    hot_keys = Lookup(
        sampled.groupBy("family").count().where("count > 1").drop("count"), "family"
    )
    members = materialize(hot_keys.inner_join(with_blocking_keys(lines), "family"))
    leaders = members.groupBy("family").agg(
        F.min(F.struct(*_LINE_COLUMNS)).alias("leader")
    )
    leaders = Lookup(leaders.select("family", "leader.*"), "family")
    pairs = leaders.inner_join(
        members, "family", **{f"other_{name}": name for name in _LINE_COLUMNS}
    )
    return pairs.where(
        f"{_OTHER_IS_EARLIER_SQL} AND {_candidate_filter_sql(min_jaccard)}"
    ).selectExpr(*_PAIR_COLUMNS, _TOTAL_SIZE_SQL)


def _generate_prefix_pairs(
    lines: DataFrame, min_jaccard: Fraction, wave: int, waves: int
) -> DataFrame:
    """Generate candidate pairs, later line first, from the prefix tokens assigned to one wave.

    The shorter line of a pair must share a larger fraction of its tokens than the longer one, so
    only about the first half of its prefix is indexed. A ``settled`` line is a known duplicate and
    does not probe the index; its whole prefix is indexed so later lines of any length can find it.

    This is a plain inner join, so Spark can split the skewed partition of a very frequent token.
    """
    prefix_tokens = lines.selectExpr(
        *_LINE_COLUMNS, "settled", "posexplode(prefix) AS (position, token)"
    )
    prefix_tokens = prefix_tokens.where(f"pmod(token, {waves}) = {wave}")
    probes = prefix_tokens.where("NOT settled").drop("settled")
    index = prefix_tokens.where(
        f"settled OR {_jaccard_threshold_sql('size - position', '2L * size', min_jaccard)}"
    )

    # If this is the first shared token, the overlap cannot exceed either line's remaining tokens.
    max_overlap_sql = "least(size - position, other_size - other_position)"
    position_filter = _jaccard_threshold_sql(
        max_overlap_sql, "bigint(size) + other_size", min_jaccard
    )
    order_filter = f"if(other_settled OR other_size = size, {_OTHER_IS_EARLIER_SQL}, other_size < size)"
    join_condition = f"token = other_token AND {_candidate_filter_sql(min_jaccard)} AND {position_filter} AND {order_filter}"
    pairs = probes.join(_with_other_prefix(index).hint("merge"), F.expr(join_condition))

    line_ids_sql = "struct(doc_id, line_no), struct(other_doc_id AS doc_id, other_line_no AS line_no)"
    pairs = pairs.selectExpr(
        f"greatest({line_ids_sql}) AS later",
        f"least({line_ids_sql}) AS earlier",
        _TOTAL_SIZE_SQL,
    )
    return pairs.select("later.*", "earlier.*", "total").toDF(*_PAIR_COLUMNS, "total")


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))


def _candidate_filter_sql(min_jaccard: Fraction) -> str:
    """Build the SQL predicate for the bitmap and length filters."""
    total_size = "bigint(size) + other_size"
    # Each differing bit implies at least one token that appears in only one of the lines.
    hamming_distance = " + ".join(
        f"bit_count({name} ^ other_{name})" for name in _BITMAP_COLUMNS
    )
    bitmap_filter = _jaccard_threshold_sql(
        f"shiftright({total_size} - ({hamming_distance}), 1)", total_size, min_jaccard
    )
    return f"{bitmap_filter} AND {_jaccard_threshold_sql('least(size, other_size)', total_size, min_jaccard)}"


def _jaccard_threshold_sql(overlap: str, total_size: str, min_jaccard: Fraction) -> str:
    """Build SQL for ``overlap / (total_size - overlap) >= min_jaccard`` in integer arithmetic."""
    return f"({overlap}) * {min_jaccard.numerator + min_jaccard.denominator}L >= ({total_size}) * {min_jaccard.numerator}L"


def _verify_candidates(
    candidates: list[DataFrame],
    texts: DataFrame,
    min_jaccard: Fraction,
    scratch: Scratch,
) -> DataFrame:
    """Return the later line of each candidate pair whose tokens meet the Jaccard threshold.

    Only lines that appear in a pair are fetched. Each pair carries the ``total`` of its two sizes,
    so only the overlap has to be computed. Lines are stored and shuffled as strings, which is much
    cheaper than using token arrays.
    """
    with Scratch() as local_scratch:
        pairs = reduce(
            DataFrame.union, (local_scratch.store(df.distinct()) for df in candidates)
        )
        line_ids = pairs.select(*_PAIR_COLUMNS[:2]).union(
            pairs.select(*_PAIR_COLUMNS[2:])
        )
        line_ids = line_ids.groupBy("doc_id").agg(
            F.collect_set("line_no").alias("wanted")
        )
        selected_lines = let(
            F.split("text", "\n"),
            lambda lines: F.transform(
                "wanted",
                lambda line_no: F.struct(
                    line_no.alias("line_no"),
                    _normalize_line(lines[line_no]).alias("line"),
                ),
            ),
        )
        candidate_texts = Lookup(line_ids, "doc_id").inner_join(
            texts, "doc_id", wanted="wanted"
        )
        lines = local_scratch.store(
            candidate_texts.select("doc_id", F.inline(selected_lines))
        )
        # Deduplicate across waves, since most pairs are found in every wave.
        line_pairs = (
            pairs.distinct()
            .join(_with_other_prefix(lines), list(_PAIR_COLUMNS[2:]))
            .join(lines, list(_PAIR_COLUMNS[:2]))
        )
        shared_tokens_sql = "array_remove(array_intersect(split(line, ' '), split(other_line, ' ')), '')"
        matches = line_pairs.where(
            _jaccard_threshold_sql(f"size({shared_tokens_sql})", "total", min_jaccard)
        )
        return scratch.store(matches.select(*_PAIR_COLUMNS[:2]).distinct())


def _filter_lines(text: Column, edit: Column) -> Column:
    def rebuild_text(lines: Column) -> Column:
        blank_line_nos = F.array_compact(
            F.transform(lines, lambda line, line_no: F.when(_is_blank(line), line_no))
        )
        retained_line_nos = F.sort_array(
            F.concat(blank_line_nos, F.coalesce(edit["kept"], F.array()))
        )
        filtered_text = F.array_join(
            F.transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        )
        return F.when(F.size(edit["kept"]) == F.size(lines), text).otherwise(
            filtered_text
        )

    return let(F.split(text, "\n"), rebuild_text)
