"""Line labels against a sum over all labellings, and text quality on held-out rows; all texts are made up."""

import itertools
import random

import numpy as np
import pyarrow as pa

from orderdesk.llm import line_quality

WORDS = "amber birch cedar delta ember frost grove heath inlet jetty".split()


def good_line(chance):
    return " ".join(chance.choices(WORDS, k=12))


def poor_line(chance):
    return " ".join(f"{w}$$" for w in chance.choices(WORDS, k=12))


def test_line_chances_equal_a_sum_over_all_labellings():
    chance = np.random.default_rng(1)
    first = np.array([0, 1, 6, 9])
    scores, changes = chance.normal(size=9) * 3, chance.normal(size=(2, 2)) * 2
    good, pairs = line_quality.line_chances(scores, changes, first)
    expected, expected_pairs = [], []
    for a, b in zip(first, first[1:]):
        n, weights = b - a, {}
        for labels in itertools.product((0, 1), repeat=int(n)):
            weights[labels] = np.exp(sum(s for s, y in zip(scores[a:b], labels) if y) + sum(changes[x, y] for x, y in zip(labels, labels[1:])))
        total = sum(weights.values())
        expected += [sum(w for y, w in weights.items() if y[i]) / total for i in range(n)]
        expected_pairs += [[[sum(w for y, w in weights.items() if y[i:i + 2] == (p, q)) / total for q in (0, 1)] for p in (0, 1)]
                           for i in range(n - 1)]
    assert np.allclose(good, expected) and np.allclose(pairs, expected_pairs)


def test_measures_of_lines():
    lines = line_quality.measured_lines(pa.array([None, "Ab é é é\n\n \nx1 $$\nx1 $$", "", "x1 $$"]))
    assert lines.first.tolist() == [0, 0, 3, 3, 4] and lines.length.tolist() == [11, 5, 5, 5]
    measures = dict(zip(line_quality.MEASURES, lines.measures.T))
    assert measures["words"].tolist() == [4, 2, 2, 2] and measures["stutter"].tolist() == [0.5, 0, 0, 0]
    assert measures["repeated"].tolist() == [0, 0, 1, 0] and measures["marks"].tolist() == [0, 0.5, 0.5, 0.5]


def test_quality_of_held_out_rows(spark):
    chance = random.Random(2)
    texts = ["\n".join((poor_line if i % 4 == 0 else good_line)(chance) for _ in range(chance.randrange(1, 8))) for i in range(500)]
    odd = [None, "", " \n\n", "one", "\n".join([good_line(chance)] * 2 + [poor_line(chance)] * 6), "x\n" * 200_000 + "é" * 3_000_000]
    docs = spark.createDataFrame(list(enumerate(texts + odd)), "doc_id long, text string")
    model = line_quality.train(docs, docs.where("doc_id < 300").selectExpr("doc_id", "doc_id % 4 <> 0 as good"))
    scores = {r.doc_id: r.score for r in line_quality.quality_scores(docs, model).collect()}
    assert all((scores[i] > 0.5) == (i % 4 != 0) for i in range(300, 500))
    assert scores[500] == scores[501] == scores[502] == model.without_lines == 0.75
    assert scores[504] < 0.5 and all(0 <= s <= 1 for s in scores.values()) and len(scores) == 506


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "text"), (1, None)], "doc_id long, text string")
    model = line_quality.train(docs, spark.createDataFrame([], "doc_id long, good boolean"))
    assert [r.score for r in line_quality.quality_scores(docs, model).collect()] == [0.5, 0.5]
    assert line_quality.quality_scores(docs.limit(0), model).count() == 0
    alike = line_quality.train(docs, docs.selectExpr("doc_id", "true as good").limit(1))
    assert all(r.score > 0.5 for r in line_quality.quality_scores(docs, alike).collect())
