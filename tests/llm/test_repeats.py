"""Line spread, repeated windows, near duplicates and line labels."""

import random

import numpy as np
from fuelscope.llm.line_crf import LineField, judge_texts, keep_good_documents, line_features, quality_verdicts_from_tables
from fuelscope.llm.line_spread import with_widespread_removed
from fuelscope.llm.near_duplicates import keep_one_of_each, near_duplicate_groups
from fuelscope.llm.repeated_windows import without_repeated_windows
from tests.llm.conftest import prose


def test_widespread_lines_stay_once(spark, corpus):
    shared = "Read our newsletter"
    texts = [(i, f"own line {i}\n {shared}\n\nend {i}") for i in range(6)] + [(7, None), (8, ""), (9, shared), (-1, shared)]
    sources = {i: f"site{i}" for i in range(10)}
    docs = corpus(texts, sources)
    rows = {r.doc_id: r for r in with_widespread_removed(docs, min_sites=6).collect()}
    assert rows[None].text == shared and rows[0].text == "own line 0\n\nend 0" and rows[9].text == ""
    assert rows[7].text is None and rows[8].text == "" and rows[3].removed_lines == 1 and rows[3].n_chars == len(rows[3].text)
    assert {r.removed_lines for r in with_widespread_removed(docs, min_sites=9).collect()} == {0}
    assert with_widespread_removed(docs.limit(0)).count() == 0


def test_long_lines_need_few_sites(spark, corpus):
    passage, unspaced, short = prose(7, 46), "この文章は多くのサイトに載っている", "Contact us"
    for sites in (2, 3, 9):
        docs = corpus([(i, f"own {i}\n{passage}\n{short}\n{unspaced}") for i in range(sites)], {i: f"site{i}" for i in range(sites)})
        texts = {r.doc_id: r.text for r in with_widespread_removed(docs).collect()}
        assert texts[0] == f"own 0\n{passage}\n{short}\n{unspaced}"
        assert texts[1] == (f"own 1\n{short}" if sites > 2 else f"own 1\n{passage}\n{short}\n{unspaced}")


def _covered(texts, window=50):
    seen, out = {}, {}
    for key in sorted(texts):
        data = texts[key].encode()
        flags = bytearray(len(data))
        starts = [data[i:i + window] for i in range(len(data) - window + 1)]
        for i, part in enumerate(starts):
            if part in seen:
                flags[i:i + window] = b"\1" * window
        seen.update(dict.fromkeys(starts))
        out[key] = bytes(b for b, f in zip(data, flags) if not f)
    return out


def test_repeated_windows_against_brute_force(spark, corpus):
    draw = random.Random(11)
    passages = [prose(100 + i, draw.randint(6, 30)) for i in range(8)] + ["é中🎉" * 9, "ab" * 40, "x" * 51, "y" * 49]
    texts = {i: draw.choice(["", " "]).join(draw.choice(passages + [prose(1000 + i * 10 + j, 5) for j in range(4)])
                                          for _ in range(draw.randint(0, 6))) for i in range(150)}
    rows = {r.doc_id: r for r in without_repeated_windows(corpus(list(texts.items()))).collect()}
    for key, kept in _covered(texts).items():
        assert bytes(rows[key].kept) == kept and rows[key].n_removed == len(texts[key].encode()) - len(kept)


def test_repeated_windows_of_odd_rows(spark, corpus, odd_texts):
    rows = without_repeated_windows(corpus(odd_texts)).collect()
    assert len(rows) == len(odd_texts) and without_repeated_windows(corpus([])).count() == 0
    by_id = {r.doc_id: r for r in rows}
    assert by_id[5].n_removed == 0 and by_id[6].n_removed == by_id[6].n_bytes and by_id[None].n_removed == 0
    assert by_id[9].n_removed == 0


def test_repeated_windows_of_many_texts_without_id(spark, corpus):
    passage = prose(7, 20)
    texts = [prose(5000 + i, 9) + (" " + passage if i % 2 else "") for i in range(3000)]
    rows = without_repeated_windows(corpus([(1, passage)] + [(-1, t) for t in texts])).collect()
    assert len(rows) == 3001
    lost = {True: 0, False: 0}
    for row in rows:
        lost[row.n_removed > 0] += row.doc_id is None
        assert row.doc_id == 1 or row.n_removed in (0, len(passage))
    assert lost == {True: 1500, False: 1500}


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_against_brute_force(spark, corpus, odd_texts):
    draw, texts = random.Random(4), {}
    for group in range(12):
        words = prose(group, draw.choice([3, 30, 200])).split()
        for _ in range(draw.choice([1, 3, 25])):
            copy = [w if draw.random() > 0.02 else draw.choice(["new", "other"]) for w in words]
            texts[len(texts)] = " ".join(copy)
    order = list(texts)
    draw.shuffle(order)
    texts = {k: texts[i] for k, i in enumerate(order)}
    sets = {k: _shingles(t) for k, t in texts.items()}
    least = {k: k for k in texts}
    for _ in range(5):
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    least[a] = min(least[a], least[b], least[least[b]])
    rows = {r.doc_id: r for r in near_duplicate_groups(corpus(list(texts.items()))).collect()}
    assert {k: (rows[k].component_id, rows[k].n_shingles) for k in texts} == {k: (least[k], len(sets[k])) for k in texts}
    odd = corpus(odd_texts)
    assert near_duplicate_groups(odd).count() == len(odd_texts)
    kept = [r.doc_id for r in keep_one_of_each(odd).collect()]
    assert 5 in kept and 6 not in kept and 10 not in kept and None in kept and {1, 2, 3, 4} <= set(kept)
    assert near_duplicate_groups(corpus([])).count() == 0


def test_counts_of_the_fixed_rules():
    rows = judge_texts(["", "a b c", "one two three four five six\none two three four five\n\n  \none two three four five",
                        prose(1, 60) + " #$"], LineField.neutral())
    assert rows[0][:6] == (0, 0, 0, 0, 0, True) and rows[1][5] and rows[2][:6] == (16, 60, 0, 1, 15, True)
    assert rows[3][2] == 2 and not rows[3][5] and rows[3][7]


def test_line_labels_separate_made_up_junk():
    clean, junk = [prose(i, 60) for i in range(60)], ["BUY!! NOW!! | $$$ ###\n" * (i % 5 + 2) for i in range(60)]
    features = [line_features([t])[0] for t in clean[:40] + junk[:40]]
    field = LineField.fit(features, [1] * 40 + [0] * 40)
    shares = [row[6] for row in judge_texts(clean[40:] + junk[40:], field)]
    assert np.mean([s >= 0.5 for s in shares[:20]]) == 1 and np.mean([s < 0.5 for s in shares[20:]]) == 1


def test_viterbi_finds_the_best_path():
    from itertools import product
    draw = np.random.default_rng(1)
    for _ in range(30):
        field = LineField(np.zeros(9), draw.normal(size=(2, 2)))
        scores = draw.normal(size=6)
        best = max(product((0, 1), repeat=6), key=lambda y: sum(s * v for s, v in zip(scores, y)) + sum(
            field.transition[a, b] for a, b in zip(y, y[1:])))
        assert tuple(field.decode(scores.tolist())) == best


def test_clean_documents_are_kept(spark, sf_mid, corpus, odd_texts):
    verdicts = quality_verdicts_from_tables(spark, sf_mid).select("doc_id", "base_failed", "kept")
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet").join(verdicts, "doc_id").where("NOT base_failed").collect()
    good, bad = ([r.kept for r in labels if r.quality == q] for q in (1, 0))
    assert np.mean(good) > 0.98 and np.mean(bad) < 0.4
    odd = corpus(odd_texts)
    kept = keep_good_documents(odd, LineField.neutral())
    assert kept.schema == odd.schema and 7 in [r.doc_id for r in kept.collect()]
