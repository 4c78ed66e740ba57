"""Naive single-machine reference implementations used to verify the library's results."""

import math
import re
from collections import Counter, defaultdict

import numpy as np


def tokens(text):
    if text is None:
        return []
    lines = re.split(r"\r\n|\r|\n", text)
    if len(lines) > 1 and lines[-1] == "":
        lines.pop()
    all_tokens = []
    for line in lines:
        parts = line.lower().split(" ")
        while line and parts and parts[-1] == "":
            parts.pop()
        all_tokens += parts
    return all_tokens


def corpus(lines):
    """Return the token sequence for the given ``corpus_lines`` rows."""
    texts = {(file_name, line_id): text for line_id, file_name, _, _, text in lines}
    return [token for key in sorted(texts) for token in tokens(texts[key])]


def build_vocabulary(sequence, min_count=5):
    counts = Counter(sequence)
    return {
        w: n
        for w, n in counts.items()
        if n >= min_count and re.fullmatch("[a-z]{2,}", w)
    }


def count_cooccurrences(sequence, vocabulary, window=15, keep_tail=False):
    """Return co-occurrence counts keyed by alphabetically sorted word pair."""
    counts = Counter()
    for position, anchor in enumerate(sequence):
        following = sequence[position + 1 : position + window]
        if anchor in vocabulary and (keep_tail or len(following) == window - 1):
            contexts = [
                word for word in following if word in vocabulary and word != anchor
            ]
            counts.update(tuple(sorted((anchor, word))) for word in contexts)
    return counts


def load_stored_counts(tables):
    """Return the valid cells of the stored co-occurrence matrix, keyed by word pair."""
    words = dict(tables["word_keys"])
    return Counter(
        {
            tuple(sorted((words[i], words[j]))): x
            for i, j, x in tables["cooc_cells"]
            if i > j and x >= 1 and i in words and j in words
        }
    )


def load_stored_model(tables, run):
    """Return a run's valid records, keyed by word: 50 vector components followed by the bias."""
    vectors = {i: vector for i, name, vector in tables["word_vectors"] if name == run}
    biases = {i: bias for i, name, bias in tables["word_biases"] if name == run}
    records = {
        word: np.array([*(vectors.get(i) or []), biases.get(i)], float)
        for i, word in tables["word_keys"]
    }
    return {
        word: r for word, r in records.items() if len(r) == 51 and np.isfinite(r).all()
    }


def _weighted_residuals(model, counts):
    for (a, b), x in counts.items():
        if a in model and b in model:
            u, v = model[a], model[b]
            yield a, b, min(1, (x / 100) ** 0.75), u[:-1] @ v[:-1] + u[-1] + v[
                -1
            ] - math.log(x)


def compute_word_losses(model, counts):
    """Return the per-cell losses for each word in the model."""
    losses = {word: [] for word in model}
    for a, b, weight, residual in _weighted_residuals(model, counts):
        losses[a].append(weight * residual**2)
        losses[b].append(weight * residual**2)
    return losses


def cost(model, counts):
    return sum(map(sum, compute_word_losses(model, counts).values())) / 2


def run_gradient_descent(model, batches, step_size, frozen=()):
    """Return the initial model followed by the updated model after each batch of counts."""
    models = [model]
    for iteration, batch in enumerate(batches, start=1):
        gradients = defaultdict(list)
        for a, b, weight, residual in _weighted_residuals(model, batch):
            gradients[a].append(weight * residual * np.append(model[b][:-1], 1))
            gradients[b].append(weight * residual * np.append(model[a][:-1], 1))
        step = step_size / math.sqrt(iteration)
        trainable = gradients.keys() - frozen
        model = model | {
            word: model[word] - step * np.mean(gradients[word], 0) for word in trainable
        }
        models.append(model)
    return models
