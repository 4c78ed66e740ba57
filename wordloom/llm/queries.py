"""Predefined queries that run each operator with production settings on full tables.

Each query takes a Spark session and a data directory. When an operator's output is as large as the
corpus, the query returns sizes and checksums instead, so results can be compared across runs or
tools.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.chunked_bpe import encode_documents
from wordloom.llm.licenses import scan_licenses
from wordloom.llm.line_dedup import remove_similar_lines
from wordloom.llm.packing import split_into_pieces, pack_pieces
from wordloom.llm.simhash import find_near_duplicate_groups
from wordloom.llm.suffix_dedup import find_repeats
from wordloom.llm.token_files import read_token_files, write_token_files
from wordloom.llm.tokenizer import get_tokenizer_path
from wordloom.llm.toxicity import SeverityModel, fit_severity, score_toxicity
from wordloom.llm.vector_search import nearest_neighbours
from wordloom.plans.parallel import repartition_if_few_files
from wordloom.plans.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with all columns, repartitioning if needed to use every core."""
    return repartition_if_few_files(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Train a severity model on the labelled documents in ``data_dir``."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return fit_severity(read_documents(spark, data_dir), labels)


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit in one sequence, with an ``ids_crc32`` checksum."""
    pieces = split_into_pieces(
        docs, get_tokenizer_path(WORD_TOKENIZER), SEQUENCE_TOKENS, end_id=0
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's spans covered by 50-byte substrings seen in an earlier document."""
    return find_repeats(read_documents(spark, data_dir), window=50).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "spans",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity using a model trained on the labelled documents."""
    return score_toxicity(
        read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checksums of each document's byte-level BPE token ids and of their decoded text."""
    docs = read_documents(spark, data_dir)
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    return encode_documents(docs, tokenizer_path, with_decoded=True).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(btrim(to_json(ids), '[]'), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "n_reused",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines with a Jaccard similarity of at least 0.8 to an earlier line."""
    return remove_similar_lines(read_documents(spark, data_dir), threshold=0.8)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and group (Hamming distance up to 4)."""
    groups = find_near_duplicate_groups(
        read_documents(spark, data_dir), shingle=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect common licences and licence notices in each document."""
    return scan_licenses(read_documents(spark, data_dir))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to token files, read them back, and checksum each one's token ids."""
    docs = read_documents(spark, data_dir)
    output_path = new_scratch_path(spark, "tokens")
    write_token_files(docs, output_path, get_tokenizer_path(WORD_TOKENIZER), end_id=2)
    return (
        read_token_files(spark, output_path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def sequence_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's sequence and offset after packing into 2,048-token sequences."""
    return pack_pieces(
        build_training_pieces(read_documents(spark, data_dir)).drop("ids"),
        SEQUENCE_TOKENS,
    )
