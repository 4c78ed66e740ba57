"""Compare end-to-end training with a reference implementation, using the same init and batches."""

from collections import Counter

import numpy as np
import pytest
from pytest import approx

from tests import by_hand, made_up
from tests.comparing import parametrize_queries, run_sql
from wordloom import TrainingSettings
from wordloom.operators.gradients import sample_minibatches
from wordloom.operators.model import init_model
from wordloom.queries.counting import GENRE_MATRICES_SQL
from wordloom.sources.matrices import load_matrix

DEFAULT_SETTINGS = TrainingSettings()


def rows_to_model(rows):
    return {row.word: np.array([*row.vector, row.bias]) for row in rows}


def init_random_model(spark, words, settings=DEFAULT_SETTINGS):
    dictionary = spark.createDataFrame([(word,) for word in words], "word string")
    return rows_to_model(init_model(dictionary, settings).collect())


def sample_batches(spark, counts, ids):
    rows = [(max(ids[a], ids[b]), min(ids[a], ids[b]), a, b) for a, b in counts]
    cells = spark.createDataFrame(rows, "i bigint, j bigint, a string, b string")
    batches = [{} for _ in range(DEFAULT_SETTINGS.iterations)]
    for row in sample_minibatches(cells).collect():
        batches[row.iteration - 1][row.a, row.b] = counts[row.a, row.b]
    return batches


def assign_ids_by_frequency(vocabulary, first_id=0):
    ranked = sorted(vocabulary, key=lambda word: (-vocabulary[word], word))
    return {word: first_id + rank for rank, word in enumerate(ranked)}


def train_from_random(spark, counts, ids, settings=DEFAULT_SETTINGS):
    initial_model = init_random_model(spark, ids, settings)
    return (
        initial_model,
        by_hand.run_gradient_descent(
            initial_model, sample_batches(spark, counts, ids), 0.1
        )[-1],
    )


def assert_model_matches(rows, expected, counts=None, loss="loss"):
    actual = rows_to_model(rows)
    assert len(rows) == len(expected)
    for word, params in expected.items():
        np.testing.assert_allclose(actual[word], params, rtol=1e-9, atol=1e-12)
    if counts is not None:
        losses = by_hand.compute_word_losses(expected, counts)
        assert {row.word: row.n_cells for row in rows} == {
            w: len(c) for w, c in losses.items()
        }
        assert [row[loss] for row in rows] == approx(
            [sum(losses[row.word]) for row in rows]
        )


def rank_analogy_candidates(model, ids, a, b, c):
    def distance(u, v):
        u, v = model[u][:-1], model[v][:-1]
        return 1 - u @ v / np.linalg.norm(u) / np.linalg.norm(v)

    return sorted(
        model, key=lambda v: (round(abs(distance(a, b) - distance(c, v)), 9), ids[v])
    )


@pytest.fixture(scope="module")
def counts(odd_rows):
    return by_hand.load_stored_counts(odd_rows)


@pytest.fixture(scope="module")
def ids(odd_rows):
    return {word: word_id for word_id, word in odd_rows["word_keys"]}


@pytest.fixture(scope="module")
def sequence(odd_rows):
    return by_hand.corpus(odd_rows["corpus_lines"])


@parametrize_queries("odd_tables", "train_vectors")
def test_train_vectors(result, spark, counts, ids):
    _, expected = train_from_random(spark, counts, ids)
    assert_model_matches(result.rows, expected, counts)


@parametrize_queries("odd_tables", "resume_training")
def test_resume_training(result, spark, odd_rows, counts, ids):
    initial_model = by_hand.load_stored_model(odd_rows, "run3")
    expected = by_hand.run_gradient_descent(
        initial_model, sample_batches(spark, counts, ids), 1
    )[-1]
    rows = result.rows
    assert_model_matches(rows, expected, counts, loss="loss_after")
    losses_before = by_hand.compute_word_losses(initial_model, counts)
    assert [row.loss_before for row in rows] == approx(
        [sum(losses_before[row.word]) for row in rows]
    )
    untrained = rows_to_model(row for row in rows if row.n_cells == 0)
    assert untrained and all(
        (params == initial_model[word]).all() for word, params in untrained.items()
    )


@parametrize_queries("odd_tables", "restart_training")
def test_restart_training(result, odd_rows, counts):
    expected = by_hand.run_gradient_descent(
        by_hand.load_stored_model(odd_rows, "run1"), [counts] * 15, 1
    )[-1]
    assert_model_matches(result.rows, expected)


@parametrize_queries("odd_tables", "training_history")
def test_training_history(result, odd_rows, counts):
    models = by_hand.run_gradient_descent(
        by_hand.load_stored_model(odd_rows, "run1"), [counts] * 15, 1
    )
    n_usable_cells = sum(a in models[0] and b in models[0] for a, b in counts)
    rows = result.rows
    assert [row.iteration for row in rows] == list(range(16))
    assert [row.step for row in rows] == [
        None,
        *(approx(t**-0.5) for t in range(1, 16)),
    ]
    assert [row.batch_cells for row in rows] == [0] + [n_usable_cells] * 15
    assert [row.cost for row in rows] == approx(
        [by_hand.cost(model, counts) for model in models]
    )


@parametrize_queries("odd_tables", "train_until_converged")
def test_train_until_converged(result, odd_rows, counts):
    models = by_hand.run_gradient_descent(
        by_hand.load_stored_model(odd_rows, "run3"), [counts] * 45, 1
    )
    costs = [by_hand.cost(model, counts) for model in models]
    converged_at = next(t for t in range(1, 46) if costs[t] >= 0.99 * costs[t - 1])
    rows = result.rows
    assert_model_matches(rows, models[converged_at])
    assert all(
        (row.iterations, row.cost) == (converged_at, approx(costs[converged_at]))
        for row in rows
    )


@parametrize_queries("odd_tables", "step_size_sweep")
def test_step_size_sweep(result, odd_rows, counts):
    rows = result.rows
    assert [row.step_size for row in rows] == [0.1, 1, 3, 10]
    assert rows[0].diverged_at is None and rows[-1].diverged_at is not None
    for row in rows:
        with np.errstate(all="ignore"):
            initial_model = by_hand.load_stored_model(odd_rows, "run1")
            models = by_hand.run_gradient_descent(
                initial_model, [counts] * 15, row.step_size
            )
            costs = [by_hand.cost(model, counts) for model in models]
        diverged_at = next((t for t in range(1, 16) if not costs[t] <= costs[0]), None)
        cost_after = None if diverged_at else approx(costs[15])
        assert row[1:] == (approx(costs[0]), diverged_at, cost_after)


@parametrize_queries("odd_tables", "vector_size_holdout")
def test_vector_size_holdout(result, spark, counts, ids):
    holdout = {
        pair: x for pair, x in counts.items() if (ids[pair[0]] + ids[pair[1]]) % 10 == 0
    }
    train = {pair: x for pair, x in counts.items() if pair not in holdout}
    rows = result.rows
    assert [row[:3] for row in rows] == [
        (size, len(train), len(holdout)) for size in (10, 25, 50)
    ]
    for row in rows:
        _, model = train_from_random(
            spark, train, ids, TrainingSettings(row.vector_size)
        )
        assert row[3:] == approx(
            [by_hand.cost(model, split) / len(split) for split in (train, holdout)]
        )


@parametrize_queries("odd_tables", "successive_runs")
def test_successive_runs(result, spark, odd_rows, counts, ids):
    model, batches = init_random_model(spark, ids), sample_batches(spark, counts, ids)
    questions = [
        q[2:] for q in odd_rows["analogy_questions"] if set(q[2:]) <= ids.keys()
    ]
    rows = result.rows
    assert [row.cost_before for row in rows[1:]] == [row.cost_after for row in rows[:2]]
    for run_number in (1, 2, 3):
        cost_before, model = (
            by_hand.cost(model, counts),
            by_hand.run_gradient_descent(model, batches, 0.1)[-1],
        )
        cost_after = by_hand.cost(model, counts)
        ranks = [
            rank_analogy_candidates(model, ids, a, b, c).index(expected)
            for a, b, c, expected in questions
        ]
        metrics = (
            len(counts),
            cost_before,
            cost_after,
            cost_after / len(ids),
            len(ranks),
            np.mean(ranks),
        )
        assert tuple(rows[run_number - 1]) == approx((run_number, *metrics))


@parametrize_queries("odd_tables", "train_on_documents")
def test_train_on_documents(result, spark, odd_rows):
    documents = [by_hand.tokens(text) for _, text in odd_rows["documents"]]
    vocabulary = by_hand.build_vocabulary(sum(documents, []))
    counts = sum(
        (by_hand.count_cooccurrences(d, vocabulary, keep_tail=True) for d in documents),
        Counter(),
    )
    _, expected = train_from_random(spark, counts, assign_ids_by_frequency(vocabulary))
    rows = result.rows
    assert_model_matches(rows, expected, counts)
    assert {row.word: row.freq for row in rows} == vocabulary


@parametrize_queries("odd_tables", "text_to_answers")
def test_text_to_answers(result, spark, odd_rows, sequence):
    ids = assign_ids_by_frequency(by_hand.build_vocabulary(sequence))
    counts = by_hand.count_cooccurrences(sequence, ids)
    _, model = train_from_random(spark, counts, ids)
    metrics = len(ids), len(counts), approx(by_hand.cost(model, counts))
    expected = []
    for question_id, _, a, b, c, answer in odd_rows["analogy_questions"]:
        ranking = (
            rank_analogy_candidates(model, ids, a, b, c)
            if {a, b, c} <= ids.keys()
            else []
        )
        rank = ranking.index(answer) if answer in ranking else None
        expected.append(
            (question_id, bool(ranking), *metrics, rank, ranking[:10] or None)
        )
    assert result.rows == expected


@parametrize_queries("odd_tables", "compare_corpora")
def test_compare_corpora(result, spark, odd_rows):
    lines = odd_rows["corpus_lines"]
    sections = {
        "magazine": [line for line in lines if line[2] == "magazine"],
        "full": lines,
    }
    rows = result.rows
    assert [row.corpus for row in rows] == sorted(sections)
    for row in rows:
        sequence = by_hand.corpus(sections[row.corpus])
        ids = assign_ids_by_frequency(by_hand.build_vocabulary(sequence))
        counts = by_hand.count_cooccurrences(sequence, ids)
        cost_before, cost_after = (
            by_hand.cost(m, counts) for m in train_from_random(spark, counts, ids)
        )
        sizes = len(sequence), len(ids), len(counts), counts.total()
        assert row[1:] == approx(
            (*sizes, cost_before, cost_after, cost_after / len(ids))
        )


@parametrize_queries("larger_tables", "analogy_places_by_corpus")
def test_larger_corpus_improves_analogy_ranks_and_both_beat_random_baseline(result):
    lines = list(zip(*run_sql("FROM corpus_lines", result.folder).to_pydict().values()))
    sections = {
        "magazine": [line for line in lines if line[2] == "magazine"],
        "full": lines,
    }
    questions = run_sql("FROM analogy_questions ORDER BY 1", result.folder).to_pylist()
    normalized_ranks = {}
    for name, section in sections.items():
        words = by_hand.build_vocabulary(by_hand.corpus(section)).keys()
        ranks = [row[f"place_{name}"] for row in result.rows]
        assert [rank is not None for rank in ranks] == [
            set(list(question.values())[2:]) <= words for question in questions
        ]
        normalized_ranks[name] = np.mean(
            [rank for rank in ranks if rank is not None]
        ) / len(words)
    # Untrained vectors would give a mean normalized rank of about 0.5.
    assert normalized_ranks["full"] < normalized_ranks["magazine"] < 0.3


@parametrize_queries("odd_tables", "compare_own_runs")
def test_compare_own_runs(result, odd_rows, counts, ids):
    rows = {row.run_name: row for row in result.rows}
    assert list(rows) == ["run0", "run1", "run2", "run3", "run4", "run5", "run9"]
    assert rows["run0"][1:] == rows["run9"][1:] == (0, 0, 0, None, 0, None)
    model = by_hand.load_stored_model(odd_rows, "run3")
    for name in ("run4", "run5"):
        previous_model, model = (
            model,
            by_hand.run_gradient_descent(model, [counts] * 15, 1)[-1],
        )
        shift = np.mean(
            [
                np.linalg.norm((model[word] - previous_model[word])[:-1])
                for word in model
            ]
        )
        ranks = [
            rank_analogy_candidates(model, ids, *query_words).index(answer)
            for _, _, *query_words, answer in odd_rows["analogy_questions"]
            if {*query_words, answer} <= model.keys()
        ]
        sizes = len(model), sum({*pair} <= model.keys() for pair in counts)
        cost = by_hand.cost(model, counts)
        assert rows[name][1:] == approx(
            (*sizes, cost, shift, len(ranks), np.median(ranks))
        )


@parametrize_queries("themed_tables", "train_genre_mix")
def test_train_genre_mix(result, spark):
    cells = run_sql(GENRE_MATRICES_SQL, result.folder).to_pylist()
    fiction, speech = (
        Counter(
            {(c["word_a"], c["word_b"]): c["x"] for c in cells if c["genre"] == genre}
        )
        for genre in ("fiction", "speech")
    )
    counts = fiction + speech
    assert fiction.keys() & speech.keys() and fiction.keys() ^ speech.keys()
    ids = assign_ids_by_frequency(
        by_hand.build_vocabulary(by_hand.corpus(made_up.make_topic_lines()))
    )
    assert_model_matches(result.rows, train_from_random(spark, counts, ids)[1], counts)


@parametrize_queries("odd_tables", "update_model")
def test_update_model(result, spark, odd_rows, counts, ids, sequence):
    new_words = {
        w: n for w, n in by_hand.build_vocabulary(sequence).items() if w not in ids
    }
    ids = ids | assign_ids_by_frequency(new_words, max(ids.values()) + 1)
    merged = counts + by_hand.count_cooccurrences(sequence, ids)
    pretrained = by_hand.load_stored_model(odd_rows, "run3")
    initial_model = init_random_model(spark, ids) | pretrained
    rows = result.rows
    assert_model_matches(
        rows,
        by_hand.run_gradient_descent(
            initial_model, sample_batches(spark, merged, ids), 0.1
        )[-1],
        merged,
    )
    assert new_words and {row.word for row in rows if row.warm} == pretrained.keys()
    for row in rows:
        assert row.total_x == sum(x for pair, x in merged.items() if row.word in pair)


@parametrize_queries("odd_tables", "fold_in_new_words")
def test_fold_in_new_words(result, odd_rows, ids, sequence):
    frozen = by_hand.load_stored_model(odd_rows, "run3")
    vocabulary = by_hand.build_vocabulary(sequence)
    new_params = {word: np.zeros(51) for word in vocabulary if word not in ids}
    counts = by_hand.count_cooccurrences(sequence, vocabulary)
    cross_counts = {
        pair: x
        for pair, x in counts.items()
        if new_params.keys() & pair and frozen.keys() & pair
    }
    fitted = by_hand.run_gradient_descent(
        frozen | new_params, [cross_counts] * 15, 1, frozen
    )[-1]
    rows = result.rows
    assert_model_matches(rows, {word: fitted[word] for word in new_params})
    assert all(
        row.n_cells == sum(row.word in pair for pair in cross_counts) > 0
        for row in rows
    )


def assert_only_injected_word_shifts(rows):
    magazine_lines = [
        line for line in made_up.make_topic_lines() if line[2] == "magazine"
    ]
    assert {row.word for row in rows} == by_hand.build_vocabulary(
        by_hand.corpus(magazine_lines)
    ).keys()
    assert [row.place for row in rows] == list(range(len(rows)))
    first, *others, last = rows
    assert first.word == "bank" and first.raw_shift > 0.8
    assert {word[0] for word in first.section_neighbors} == {"a"}
    assert (last.word, last.shift) == ("alone", None)
    assert np.mean([row.shift for row in others]) < 0.05
    assert np.mean([row.raw_shift for row in others]) > 0.05


@parametrize_queries("themed_tables", "genre_meaning_shift")
def test_word_that_changes_topic_has_largest_shift(result):
    assert_only_injected_word_shifts(result.rows)


EXPECTED_ON_EMPTY_TABLES = {
    "train_vectors": [],
    "text_to_answers": [],
    "update_model": [],
    "fold_in_new_words": [],
    "train_until_converged": [],
    "genre_meaning_shift": [],
    "compare_own_runs": [],
    "training_history": [(t, approx(t**-0.5) if t else None, 0, 0) for t in range(16)],
    "step_size_sweep": [(size, 0, None, 0) for size in (0.1, 1, 3, 10)],
    "vector_size_holdout": [(size, 0, 0, None, None) for size in (10, 25, 50)],
    "successive_runs": [
        (run_number, 0, 0, 0, None, 0, None) for run_number in (1, 2, 3)
    ],
    "compare_corpora": [
        (name, 0, 0, 0, 0, 0, 0, None) for name in ("full", "magazine")
    ],
}


@parametrize_queries("empty_tables", *EXPECTED_ON_EMPTY_TABLES)
def test_on_empty_tables(result):
    assert result.rows == EXPECTED_ON_EMPTY_TABLES[result.name]
