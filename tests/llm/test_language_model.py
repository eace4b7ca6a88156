"""The hidden Markov language model against brute force, and on texts it has not seen."""

import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from fuelscope.llm.hidden_markov import Counts, Model, add_expected, document_scores_from_tables, log_likelihoods, score_texts
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def small_model():
    draw = np.random.default_rng(3)
    return Model(draw.dirichlet(np.ones(3)), draw.dirichlet(np.ones(3), 3), draw.dirichlet(np.ones(4), 3).T)


def paths(model, sequence):
    """Every path of states through the sequence with its probability."""
    for path in itertools.product(range(3), repeat=len(sequence)):
        p = model.start[path[0]]
        for i, (state, symbol) in enumerate(zip(path, sequence)):
            p = p * model.emit[symbol, state] * (model.move[path[i - 1], state] if i else 1)
        yield path, float(p)


SEQUENCES = [[0], [1, 2, 3, 3, 0], [3, 3], [2, 0, 1]]


def test_likelihood_and_counts_against_all_paths(small_model):
    symbols, lengths = np.array(sum(SEQUENCES, [])), np.array(list(map(len, SEQUENCES)))
    counts, expected = Counts(4, 3), Counts(4, 3)
    add_expected(small_model, counts, symbols, lengths)
    found = log_likelihoods(small_model, symbols, lengths)
    for sequence, log_p in zip(SEQUENCES, found):
        total = sum(p for _, p in paths(small_model, sequence))
        assert log_p == pytest.approx(math.log(total), rel=1e-4)
        for path, p in paths(small_model, sequence):
            expected.start[path[0]] += p / total
            for i, (state, symbol) in enumerate(zip(path, sequence)):
                expected.emit[symbol, state] += p / total
                if i:
                    expected.move[path[i - 1], state] += p / total
    assert np.allclose(counts.table, expected.table, rtol=1e-3, atol=1e-4)


def test_scores_of_odd_rows(corpus, odd_texts):
    rows = odd_texts + [(20, "w" * 100 + " Amber amber\x1famber \x85 ber")]
    found = score_texts(corpus(rows), F.col("doc_id") != 7).collect()
    assert len(found) == len(rows)
    tokens = {i: [*(t or "").encode().lower().split(), b""] for i, t in rows}
    count = Counter(t for i, text in rows if i not in (7, -1) for t in [*(text or "").encode().lower().split(), b""])
    total, distinct = sum(count.values()), len(count)
    for r in found:
        own = tokens[-1 if r.doc_id is None else r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in count for t in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((count[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in own))
        assert r.score < 0 and math.isfinite(r.score)
    assert score_texts(corpus([]), F.lit(True)).collect() == []
    assert math.isfinite(score_texts(corpus([(1, "no training")]), F.lit(False)).first().score)


def test_probabilities_of_different_texts_stay_below_one(corpus):
    draw = random.Random(1)
    texts = [(i, draw.choice(["ab", "cd", "ef"])) for i in range(40)]
    found = {r.doc_id: r.score for r in score_texts(corpus([*texts, (100, "ab"), (101, "cd"), (102, "ef"), (103, "")]),
                                                    F.col("doc_id") < 100).where("doc_id >= 100").collect()}
    assert 0.3 < sum(10 ** s for s in found.values()) <= 1.0001


def test_better_than_counts_alone_on_held_out_texts(spark, sf_mid):
    rows = document_scores_from_tables(spark, sf_mid).collect()
    held_out = [r for r in rows if r.held_out]
    assert {r.doc_id for r in held_out} == {r.doc_id for r in rows if zlib.crc32(str(r.doc_id).encode()) % 5 == 1}
    tokens = sum(r.n_tokens for r in held_out)
    assert sum(r.score for r in held_out) / tokens > sum(r.base_score for r in held_out) / tokens + 0.15
