"""Input tables for the built-in queries."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators.model import filter_valid_records
from wordloom.operators.search import UnitVectors, directions
from wordloom.operators.tokens import deduplicate_lines, tokenize
from wordloom.plans.parallel import repartition_if_few_files
from wordloom.plans.scratch import new_scratch_path
from wordloom.schemas import Matrix
from wordloom.sources.models import load_run
from wordloom.sources.tables import read_table
from wordloom.sources.text_files import write_text_files

FIRST_RUN = "run1"
LAST_RUN = "run3"
SAVED_RUNS = (FIRST_RUN, "run2", LAST_RUN)


class InputTables:
    """Lazily reads the input tables from a directory and validates their schemas."""

    def __init__(self, spark: SparkSession, input_dir: str):
        self.spark = spark
        self.folder = str(input_dir)

    def table(self, name: str) -> DataFrame:
        """Read a raw input table by name."""
        return read_table(self.spark, self.folder, name)

    @cached_property
    def lines(self) -> DataFrame:
        """The corpus lines, including duplicates."""
        return self.table("corpus_lines")

    @cached_property
    def documents(self) -> DataFrame:
        """The documents, repartitioned for parallelism if the table has few files."""
        return repartition_if_few_files(self.table("documents"), "doc_id")

    @cached_property
    def dictionary(self) -> DataFrame:
        """The stored dictionary."""
        return self.table("word_keys")

    @cached_property
    def cells(self) -> DataFrame:
        """The stored co-occurrence cells, including invalid ones."""
        return self.table("cooc_cells")

    @cached_property
    def vectors(self) -> DataFrame:
        """The vectors of all saved runs, including invalid ones."""
        return self.table("word_vectors")

    @cached_property
    def biases(self) -> DataFrame:
        """The biases of all saved runs, including invalid ones."""
        return self.table("word_biases")

    @cached_property
    def questions(self) -> DataFrame:
        """The analogy questions."""
        return self.table("analogy_questions")

    @cached_property
    def requests(self) -> DataFrame:
        """The word pair similarity requests, including duplicates."""
        return self.table("word_pairs")

    @property
    def matrix(self) -> Matrix:
        """The stored dictionary and cells."""
        return Matrix(self.dictionary, self.cells)

    def tokens(self, *columns: str, keep_empty: bool = False) -> DataFrame:
        """Tokenize the deduplicated lines, keeping the given columns. The result is unordered."""
        return tokenize(deduplicate_lines(self.lines, *columns), keep_empty)

    def export_lines(self) -> str:
        """Write the lines as text files and return a glob pattern that matches them."""
        return write_text_files(self.lines, new_scratch_path(self.spark, "text"))

    def model(self, run_name: str = LAST_RUN, biases: bool = True) -> DataFrame:
        """Load one run's valid model records for the words in the dictionary."""
        return filter_valid_records(
            load_run(self.dictionary, self.folder, run_name, biases)
        )

    def records(self) -> DataFrame:
        """Return the valid model records of all runs for the words in the dictionary."""
        joined_df = self.vectors.join(self.biases, ["run_name", "word_id"])
        return filter_valid_records(joined_df).join(self.dictionary, "word_id")

    def known_words(self) -> UnitVectors:
        """Return unit vectors for the words with a valid, nonzero vector in the latest run."""
        return directions(
            load_run(self.dictionary, self.folder, LAST_RUN, biases=False)
        )

    def known_words_by_run(
        self, run_names: tuple[str, ...] | None = None
    ) -> UnitVectors:
        """Return the unit vectors of each given run, or of all runs by default."""
        vectors = (
            self.vectors.where(F.col("run_name").isin(*run_names))
            if run_names
            else self.vectors
        )
        return directions(vectors.join(self.dictionary, "word_id"), by=["run_name"])
