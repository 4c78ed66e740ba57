"""Common table expressions (CTEs) shared by the DuckDB versions of the queries."""


def tokens_cte(source: str, order_by: str) -> str:
    """Build the ``tokens`` CTE: ``source`` tokenized into ``pos``, ``position`` and ``token``."""
    return rf"""
tokens AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY {order_by}, pos) - 1 AS position
    FROM (
        SELECT * EXCLUDE (parts), (generate_subscripts(parts, 1) - 1)::INTEGER AS pos,
               lower(unnest(parts)) AS token
        FROM (
            SELECT * EXCLUDE (text), flatten([
                CASE WHEN line = '' THEN ['']
                     WHEN rtrim(line, ' ') = '' THEN []
                     ELSE string_split(rtrim(line, ' '), ' ') END
                FOR line IN regexp_split_to_array(
                    regexp_replace(text, '(\r\n|\r|\n)\z', ''), '\r\n|\r|\n')
            ]) AS parts
            FROM {source})))"""


def pairs_cte(sequence_key: str, keep_tail: bool, size: int = 15) -> str:
    """Build the ``pairs`` CTE: one row per token and following ``context`` in its window."""
    return f"""
pairs AS (
    SELECT a.*, b.token AS context
    FROM (SELECT *, unnest(range(1, {size})) AS distance,
                 max(position) OVER (PARTITION BY sequence) - position AS remaining
          FROM (SELECT *, {sequence_key} AS sequence FROM tokens)) a
    JOIN (SELECT *, {sequence_key} AS sequence FROM tokens) b
      ON b.position = a.position + a.distance AND b.sequence = a.sequence
    WHERE {keep_tail} OR remaining >= {size - 1})"""


def model_cte(run_name: str) -> str:
    """Build the ``model`` CTE: dictionary words with a valid vector and bias in the given run."""
    return f"{RECORDS}, model AS (FROM records WHERE run_name = '{run_name}')"


IS_WORD = "regexp_full_match(token, '[a-z]{2,}')"

LINE_TOKENS = tokens_cte("(SELECT DISTINCT * FROM corpus_lines)", "file_name, line_id")

DOCUMENT_TOKENS = tokens_cte("(SELECT doc_id, text FROM documents)", "doc_id")

CORPUS_PAIRS = pairs_cte("0", keep_tail=False)

VOCABULARY = f"""
vocabulary AS (
    SELECT token AS word, count(*) AS freq FROM tokens WHERE {IS_WORD}
    GROUP BY 1 HAVING freq >= 5)"""

VOCABULARY_PAIRS = f"""{VOCABULARY},
vocabulary_pairs AS (
    SELECT *, least(token, context) AS word_a, greatest(token, context) AS word_b
    FROM pairs
    WHERE token != context
      AND token IN (SELECT word FROM vocabulary) AND context IN (SELECT word FROM vocabulary))"""

ID_PAIRS = """
id_pairs AS (
    SELECT a.word_id AS anchor_id, c.word_id AS context_id,
           greatest(anchor_id, context_id) AS i, least(anchor_id, context_id) AS j
    FROM pairs JOIN word_keys a ON a.word = token JOIN word_keys c ON c.word = context
    WHERE token != context)"""

VALID_CELLS = """
valid AS (
    SELECT *, least(1, pow(x / 100, 0.75)) AS weight
    FROM cooc_cells
    WHERE i > j AND x >= 1
      AND i IN (SELECT word_id FROM word_keys) AND j IN (SELECT word_id FROM word_keys)),
sides AS (
    SELECT *, i AS word_id, j AS context_id FROM valid UNION ALL SELECT *, j, i FROM valid)"""

VALID_VECTORS = """
sound AS MATERIALIZED (
    FROM word_vectors JOIN word_keys USING (word_id)
    WHERE len(vector) = 50 AND len([c FOR c IN vector IF isfinite(c)]) = 50)"""

RECORDS = f"""{VALID_VECTORS},
records AS (FROM sound JOIN word_biases USING (run_name, word_id) WHERE isfinite(bias))"""

SCORED_CELLS = f"""{VALID_CELLS}, {model_cte("run3")},
scored AS (
    SELECT sides.*, other.vector AS other_vector, other.word AS context,
           list_dot_product(own.vector, other.vector) + own.bias + other.bias - ln(x) AS residual,
           weight * residual AS g, g * residual AS loss
    FROM sides JOIN model own USING (word_id) JOIN model other ON other.word_id = context_id)"""

KNOWN_WORDS = f"""{VALID_VECTORS},
known_by_run AS (FROM sound WHERE list_max([abs(c) FOR c IN vector]) > 0),
known AS (FROM known_by_run WHERE run_name = 'run3')"""

REQUEST_DISTANCES = f"""{KNOWN_WORDS},
distances AS (
    SELECT r.*, round(1 - list_cosine_similarity(a.vector, b.vector), 9) AS distance
    FROM (SELECT DISTINCT * FROM word_pairs) r
    LEFT JOIN known a ON a.word = word_a LEFT JOIN known b ON b.word = word_b)"""
