"""Distance, nearest neighbor and clustering queries on the saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordloom.operators import clusters, neighbors, projection, similarity
from wordloom.operators.analogies import question_words
from wordloom.operators.model import get_run_names
from wordloom.queries.common_sql import (
    KNOWN_WORDS,
    LINE_TOKENS,
    REQUEST_DISTANCES,
    VALID_VECTORS,
)
from wordloom.queries.inputs import InputTables


def lookup_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up the id and vector of every word in the requests."""
    inputs = InputTables(spark, sf_dir)
    return similarity.lookup_vectors(
        inputs.requests, inputs.dictionary, inputs.model(biases=False)
    )


LOOKUP_VECTORS_SQL = f"""
WITH {VALID_VECTORS}
SELECT word, word_id, vector
FROM (SELECT word_a AS word FROM word_pairs UNION SELECT word_b FROM word_pairs)
LEFT JOIN word_keys USING (word)
LEFT JOIN (FROM sound WHERE run_name = 'run3') USING (word, word_id)
WHERE word IS NOT NULL"""


def cosine_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the cosine distance for each distinct request."""
    inputs = InputTables(spark, sf_dir)
    requests = inputs.requests.select("pair_id", "word_a", "word_b").distinct()
    return similarity.cosine_distances(
        requests, similarity.build_unit_vector_lookup(inputs.known_words())
    )


COSINE_DISTANCES_SQL = f"""
WITH {REQUEST_DISTANCES} SELECT pair_id, word_a, word_b, distance FROM distances"""


def rating_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the Spearman correlation between each saved run's similarities and human ratings."""
    inputs = InputTables(spark, sf_dir)
    requests = inputs.requests.drop("asked_at").distinct()
    run_names = get_run_names(inputs.vectors)
    return similarity.rating_agreement(requests, inputs.known_words_by_run(), run_names)


RATING_AGREEMENT_SQL = f"""
WITH {KNOWN_WORDS},
rated AS (SELECT DISTINCT * FROM word_pairs WHERE isfinite(rating)),
scored AS MATERIALIZED (
    SELECT a.run_name, rating, round(list_cosine_similarity(a.vector, b.vector), 9) AS similarity
    FROM rated JOIN known_by_run a ON a.word = word_a
    LEFT JOIN known_by_run b ON b.word = word_b AND b.run_name = a.run_name),
ranks AS (
    SELECT run_name,
           rank() OVER (PARTITION BY run_name ORDER BY rating)
               + (count(*) OVER (PARTITION BY run_name, rating) - 1) / 2 AS u,
           rank() OVER (PARTITION BY run_name ORDER BY similarity)
               + (count(*) OVER (PARTITION BY run_name, similarity) - 1) / 2 AS v
    FROM scored WHERE similarity IS NOT NULL)
SELECT run_name, (SELECT count(*) FROM rated) AS n_rated, count(u) AS n_used,
       if(min(u) < max(u) AND min(v) < max(v), corr(u, v), NULL) AS correlation
FROM (SELECT DISTINCT run_name FROM word_vectors) LEFT JOIN ranks USING (run_name) GROUP BY 1"""


def nearest_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ten nearest neighbors of each word in the analogy questions."""
    inputs = InputTables(spark, sf_dir)
    return similarity.nearest_words(
        question_words(inputs.questions), inputs.known_words()
    )


NEAREST_WORDS_SQL = f"""
WITH {KNOWN_WORDS},
distances AS (
    SELECT p.word, v.word_id, v.word AS neighbor,
           round(1 - list_cosine_similarity(p.vector, v.vector), 9) AS distance
    FROM known p JOIN known v ON v.word != p.word
    WHERE p.word IN (SELECT unnest([word_a, word_b, word_c, expected]) FROM analogy_questions))
SELECT word, (row_number() OVER nearest - 1)::INTEGER AS place, neighbor, distance
FROM distances WINDOW nearest AS (PARTITION BY word ORDER BY distance, word_id)
QUALIFY place < 10"""


def line_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embed each corpus line as the L2-normalized mean of its word vectors."""
    inputs = InputTables(spark, sf_dir)
    # Deduplicating on line_id also partitions by it, so the later aggregation avoids a shuffle.
    lines = inputs.lines.select("line_id", "text").dropDuplicates(["line_id"])
    return similarity.text_vectors(lines, "line_id", inputs.model(biases=False))


LINE_VECTORS_SQL = f"""
WITH {LINE_TOKENS}, {KNOWN_WORDS},
uses AS (SELECT line_id, token, vector FROM tokens LEFT JOIN known ON word = token),
components AS (
    SELECT line_id, k, sum(c) AS total, sqrt(sum(total * total) OVER (PARTITION BY line_id)) AS norm
    FROM (SELECT line_id, unnest(vector) AS c, generate_subscripts(vector, 1) AS k FROM uses)
    GROUP BY 1, 2)
FROM (SELECT line_id, count(token) AS n_tokens, count(vector) AS n_known
      FROM (SELECT DISTINCT line_id FROM corpus_lines) LEFT JOIN uses USING (line_id) GROUP BY 1)
LEFT JOIN (SELECT line_id, list(round(total / norm, 9) ORDER BY k) AS vector
           FROM components WHERE norm > 0 GROUP BY 1) USING (line_id)"""


def approx_neighbor_graph(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find ten approximate nearest neighbors per word, without an all-pairs comparison."""
    return neighbors.neighbor_graph(InputTables(spark, sf_dir).known_words())


def approx_close_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find word pairs with very high cosine similarity, such as inflections. May miss a few."""
    return neighbors.close_words(InputTables(spark, sf_dir).known_words())


def word_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group the vocabulary into 20 clusters by cosine similarity."""
    return clusters.word_clusters(InputTables(spark, sf_dir).known_words())


def word_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project the latest run's vectors onto their top two principal components for plotting."""
    return projection.word_map(InputTables(spark, sf_dir).known_words())
