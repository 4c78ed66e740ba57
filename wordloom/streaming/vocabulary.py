"""Streaming jobs for word counts, dictionary coverage and new word detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import is_word
from wordloom.operators.cooccurrence import word_ids
from wordloom.operators.tokens import tokenize
from wordloom.operators.vocabulary import filter_vocabulary, count_words
from wordloom.operators.vocabulary_reports import mark_unknown_words
from wordloom.plans.ordering import top_k
from wordloom.plans.scratch import materialize
from wordloom.settings import VocabularyRule
from wordloom.sources.snapshots import SnapshotTransaction
from wordloom.streaming.job import StreamJob


class VocabularyStream(StreamJob):
    """Maintains running word counts and derives the vocabulary from them."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        rule: VocabularyRule = VocabularyRule(),
    ):
        super().__init__(spark, output_dir)
        self._rule = rule

    def absorb(self, batch_df: DataFrame, txn: SnapshotTransaction) -> None:
        counts = count_words(tokenize(batch_df)).where(is_word("word", self._rule))
        txn.add("word_counts", counts, self._merge)

    def result(self) -> DataFrame:
        return filter_vocabulary(self._merge(self.read("word_counts")), self._rule)

    @staticmethod
    def _merge(counts: DataFrame) -> DataFrame:
        return counts.groupBy("word").agg(F.expr("sum(freq) AS freq"))


class DailyCoverageStream(StreamJob):
    """Counts out-of-vocabulary words per UTC event date. Late data updates its original date."""

    columns = ("written_at", "text")

    def __init__(
        self,
        dictionary: DataFrame,
        output_dir: str,
        rule: VocabularyRule = VocabularyRule(),
    ):
        super().__init__(dictionary.sparkSession, output_dir)
        self._ids = word_ids(dictionary)
        self._rule = rule

    def absorb(self, batch_df: DataFrame, txn: SnapshotTransaction) -> None:
        # Derive the date from epoch seconds so it is independent of the session time zone.
        day_sql = (
            "date_from_unix_date(int(floor(unix_seconds(written_at) / 86400))) AS day"
        )
        dated_df = batch_df.where("written_at IS NOT NULL").selectExpr(day_sql, "text")
        tokens = mark_unknown_words(
            tokenize(dated_df, keep_empty=True), self._ids, self._rule
        )
        counts = tokens.selectExpr(
            "day",
            "if(pos > 0, 0L, 1L) AS n_lines",
            "if(is_word, 1L, 0L) AS n_words",
            "if(is_unknown, 1L, 0L) AS n_unknown",
        )
        if "days" in txn.tables:
            counts = counts.union(txn.read("days").select(counts.columns))
        daily_counts = counts.groupBy("day").agg(
            *(F.sum(name).alias(name) for name in counts.columns[1:])
        )
        txn.replace(
            "days",
            daily_counts.selectExpr(
                "*", "try_divide(n_unknown, n_words) unknown_share"
            ),
        )

    def result(self) -> DataFrame:
        return self.read("days")


class NewWordStream(StreamJob):
    """Detects out-of-vocabulary words that reach ``min_count``, and when they reached it.

    The state per word is only its count and its earliest ``min_count`` timestamps, which is enough
    for late data to move both ``first_at`` and ``qualified_at`` earlier.
    """

    columns = ("written_at", "text")

    def __init__(
        self,
        dictionary: DataFrame,
        output_dir: str,
        rule: VocabularyRule = VocabularyRule(),
    ):
        super().__init__(dictionary.sparkSession, output_dir)
        self._ids = word_ids(dictionary)
        self._rule = rule

    def absorb(self, batch_df: DataFrame, txn: SnapshotTransaction) -> None:
        min_count = self._rule.min_count
        tokens = tokenize(batch_df.where("written_at IS NOT NULL"))
        unknown_tokens = mark_unknown_words(tokens, self._ids, self._rule).where(
            "is_unknown"
        )
        occurrences = materialize(
            unknown_tokens.selectExpr("token AS word", "written_at")
        )
        earliest_df = top_k(occurrences, ["word"], ["written_at"], min_count)
        counts = occurrences.groupBy("word").count()
        batch_state = earliest_df.selectExpr(
            "word", "array(written_at) AS earliest", "0L AS freq"
        ).union(counts.selectExpr("word", "array()", "count"))
        txn.add("sightings", self._merge(batch_state), self._merge)

        updated_state = txn.read("sightings").join(counts, "word", "left_semi")
        qualified_df = (
            self._merge(updated_state)
            .where(f"freq >= {min_count}")
            .selectExpr(
                "word",
                "earliest[0] AS first_at",
                f"earliest[{min_count - 1}] AS qualified_at",
                "freq",
            )
        )
        txn.add("new_words", qualified_df, self._latest)

    def result(self) -> DataFrame:
        return self._latest(self.read("new_words"))

    def _merge(self, state_df: DataFrame) -> DataFrame:
        earliest_sql = f"slice(sort_array(flatten(collect_list(earliest))), 1, {self._rule.min_count})"
        return state_df.groupBy("word").agg(
            F.expr(f"{earliest_sql} AS earliest"), F.expr("sum(freq) AS freq")
        )

    @staticmethod
    def _latest(new_words: DataFrame) -> DataFrame:
        latest = F.expr("max_by(struct(first_at, qualified_at, freq), freq) AS latest")
        return new_words.groupBy("word").agg(latest).select("word", "latest.*")
