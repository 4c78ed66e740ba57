"""Plain text I/O for corpora, preserving line order, and for vectors shared with other tools."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.filesystem import get_path_depth
from wordloom.functions.text import normalize_line_endings
from wordloom.functions.vectors import is_finite_vector
from wordloom.plans.lookup import Lookup
from wordloom.plans.ordering import ROW_IN_RANGE_SQL, with_row_number
from wordloom.sources.folder_names import (
    FOLDER_NAME_PREFIX,
    decode_folder_name,
    encode_folder_name,
)

READING_ORDER = ("file_name", "part", "split_start", "row_in_task")

_EXPORTED_PATH_PATTERN = f"/file=({FOLDER_NAME_PREFIX}[^/]*)/part-([0-9]+)-"


def scan_text_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read files matching a glob, one row per line, with ``text`` and ``READING_ORDER`` columns.

    Spark packs file splits into tasks by size, so row order is not preserved across splits; sorting
    by ``READING_ORDER`` restores it. Files are named and ordered by their path relative to the
    glob's last directory before any wildcard. A partition directory written by
    ``write_text_files`` is treated as the original file.
    """
    path = "_metadata.file_path"
    folder, part_number = (
        f"nullif(regexp_extract({path}, '{_EXPORTED_PATH_PATTERN}', {n}), '')"
        for n in (1, 2)
    )
    depth = get_path_depth(spark, re.sub(r"[^/]*[*?\[{].*", "", pattern) or ".")
    relative_path = (
        f"regexp_replace({path}, '^[^/]*(//[^/]*)?+(/[^/]+){{0,{depth}}}/', '')"
    )
    decoded_path = f"url_decode(replace({relative_path}, '+', '%2B'))"
    return spark.read.text(pattern, recursiveFileLookup=True).selectExpr(
        f"coalesce({decode_folder_name(folder)}, {decoded_path}) AS file_name",
        f"coalesce(bigint({part_number}), 0) AS part",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS row_in_task",
        "value AS text",
    )


def read_corpus(spark: SparkSession, pattern: str) -> DataFrame:
    """Read the lines of the matching files, with global and per-file line numbers."""
    lines = with_row_number(scan_text_files(spark, pattern), READING_ORDER, "position")
    file_offsets = Lookup(
        lines.groupBy("file_name").agg(F.expr("min(position) AS start")), "file_name"
    )
    return file_offsets.inner_join(lines, "file_name", start="start").selectExpr(
        "position", "file_name", "position - start AS line_no", "text AS line"
    )


def fingerprint_files(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return the file count and a checksum of the files' paths, sizes and modification times."""
    files = spark.read.load(pattern, "binaryFile", recursiveFileLookup=True)
    checksum = (
        "coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0) AS checksum"
    )
    return files.selectExpr("count(*) AS count", checksum).first().asDict()


def write_text_files(lines: DataFrame, output_dir: str) -> str:
    """Export lines to a new directory as UTF-8 text, and return a glob for reading them back.

    Each ``file_name`` becomes a partition, ``file=@<name>``, whose part files hold its deduplicated
    lines in ``line_id`` order. Lines are range-partitioned, so a large file spans many tasks.
    """
    texts = lines.select("file_name", "line_id", "text").where("text IS NOT NULL")
    files = texts.groupBy("file_name").agg(F.expr("min(line_id) AS first_id"))
    files = Lookup(
        files.withColumn("file", F.expr(encode_folder_name("file_name"))), "file_name"
    )
    lookup_columns = {column: column for column in ("file", "first_id")}
    joined_df = files.inner_join(
        files.hold(texts.distinct()), "file_name", **lookup_columns
    )
    sorted_df = joined_df.repartitionByRange("file", "line_id").sortWithinPartitions(
        "file", "line_id"
    )
    is_first_line_sql = f"{ROW_IN_RANGE_SQL} = 0 OR line_id = first_id"
    output_df = sorted_df.select(
        "file", _escape_leading_bom(normalize_line_endings("text"), is_first_line_sql)
    )
    output_df.write.option("maxRecordsPerFile", 0).partitionBy("file").text(output_dir)
    return f"{output_dir}/*"


def write_vectors_text(words: DataFrame, output_dir: str) -> None:
    """Write ``word c1 c2 ...`` lines, skipping words that this format cannot represent."""
    valid_df = words.where(F.col("word").rlike(r"\A[^ \r\n]+\z"))
    line = F.expr("concat_ws(' ', word, cast(vector AS array<string>))")
    output_df = valid_df.select(_escape_leading_bom(line, f"{ROW_IN_RANGE_SQL} = 0"))
    output_df.write.option("maxRecordsPerFile", 0).text(output_dir)


def read_vectors_text(spark: SparkSession, pattern: str, vector_size: int) -> DataFrame:
    """Parse ``word c1 c2 ...`` lines.

    The job fails on any line that is not a word followed by ``vector_size`` finite numbers.
    """
    fields_df = spark.read.text(pattern).selectExpr("split(value, ' ') AS fields")
    parsed_df = fields_df.selectExpr(
        "fields[0] AS word",
        "try_cast(slice(fields, 2, size(fields)) AS array<double>) AS vector",
    )
    is_valid = F.expr("word != ''") & is_finite_vector("vector", vector_size)
    parse_error = F.expr(
        f"raise_error('expected a word and {vector_size} numbers in the line of: ' || word)"
    )
    return parsed_df.withColumn(
        "vector", F.when(is_valid, F.col("vector")).otherwise(parse_error)
    )


def _escape_leading_bom(line: Column, is_first_line_sql: str) -> Column:
    """Duplicate a U+FEFF at the start of a file, since readers strip it as a byte order mark."""
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    return F.concat(
        F.when(F.expr(is_first_line_sql) & line.startswith(bom), bom).otherwise(""),
        line,
    )
