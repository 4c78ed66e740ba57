"""From raw documents to packed training sequences, with the operators of ``wordloom.llm``.

A stage takes a session, the documents that the stage before it kept, and the folder of the input
tables. Every stage but the last returns documents with the columns that it was given.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from wordloom.llm.line_dedup import remove_similar_lines
from wordloom.llm.packing import assemble_sequences, pack_pieces
from wordloom.llm.queries import (
    SEQUENCE_TOKENS,
    read_documents,
    train_toxicity_model,
    build_training_pieces,
)
from wordloom.llm.simhash import remove_near_duplicates
from wordloom.llm.suffix_dedup import remove_repeats
from wordloom.llm.toxicity import remove_toxic
from wordloom.plans.scratch import Scratch
from wordloom.session import build_session


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in ``sf_dir``."""
    return remove_toxic(docs, train_toxicity_model(spark, sf_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines whose word-level Jaccard similarity to an earlier line is at least 0.8."""
    return remove_similar_lines(docs, threshold=0.8)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per SimHash cluster (4-word shingles, Hamming distance <= 4)."""
    return remove_near_duplicates(docs, shingle=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50 bytes or more that also occur in an earlier document."""
    return remove_repeats(docs, window=50)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids, sequence id and offset."""
    return pack_pieces(build_training_pieces(docs), SEQUENCE_TOKENS).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written to shared storage as Parquet and read back, so losing an executor
    never recomputes an earlier stage. See each stage's operator for how it handles null, empty and
    very long texts, null and duplicate ids, extra columns and empty tables.
    """
    scratch, previous_outputs = Scratch(), []
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir))
        scratch.discard(*previous_outputs)
        previous_outputs = [docs]
    return docs


def main() -> None:
    """Turn a folder's documents into training sequences, and write them as Parquet."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.tables)).write.parquet(args.output)


if __name__ == "__main__":
    main()
