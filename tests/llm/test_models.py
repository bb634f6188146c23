"""Classifiers on held-out rows, vectors against brute force, and the pipeline.

All texts and vectors are made up for the tests.
"""

import random

import numpy as np
import pytest

from tablewright.llm import quality, toxicity, vectors
from tests.conftest import data_dir

WORDS = [f"{a}{b}{c}" for a in "bdfklmnprst" for b in "aeiou" for c in ("n", "r", "st", "ling")]


def sentence(rng, *extra):
    words = rng.choices(WORDS, k=8) + list(extra)
    rng.shuffle(words)
    return " ".join(words).capitalize() + ". "


def test_toxicity_ignores_which_group_is_named(spark):
    rng = random.Random(3)
    texts, labels = [], []
    for i in range(400):
        # In the sample, toxic texts name one group far more often than others do.
        toxic = i % 2
        extra = ["grobnik"] if toxic and rng.random() < 0.7 else []
        extra += ["muslims"] if rng.random() < (0.8 if toxic else 0.1) else []
        texts.append("".join(sentence(rng) for _ in range(5)) + sentence(rng, *extra))
        labels.append(toxic)
    model = toxicity.train(texts, labels)
    free = toxicity.train(texts, labels, swap_penalty=0.0)
    rows = [(1, sentence(rng, "muslims")), (2, sentence(rng, "christians")), (3, sentence(rng, "grobnik")), (4, ""), (5, None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, score string")
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    plain = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, free).collect()}
    assert score[3] > 0.7 and max(score[i] for i in (1, 2, 4, 5)) < 0.5
    assert abs(score[1] - score[2]) < 0.05 and plain[1] - plain[2] > 0.2
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0


def test_quality_finds_the_bad_passage(spark):
    rng = random.Random(5)

    def text(good):
        parts = ["".join(sentence(rng) for _ in range(12)) for _ in range(4)]
        if not good:
            parts[rng.randrange(4)] = " ".join([rng.choice(WORDS).upper() + "!!"] * 150)
        return "\n".join(parts)

    model = quality.train([text(i % 2) for i in range(200)], [i % 2 for i in range(200)])
    docs = spark.createDataFrame([(i, text(i % 2)) for i in range(60)] + [(60, ""), (61, None)], "doc_id bigint, text string")
    score = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert np.mean([(score[i] >= 0.5) == bool(i % 2) for i in range(60)]) > 0.95
    assert 0 <= score[60] == score[61] <= 1


def test_one_label_or_none():
    assert toxicity.train([], []).bias < 0 and quality.train(["a"], [1]).bias[0] > 0


def test_larger_tables_visit_a_smaller_share_of_the_lists():
    points = np.random.default_rng(3).normal(size=(20_000, 24))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    shares = []
    for rows in (1_000, 1_000_000, 100_000_000):
        lists = vectors.lists_for(rows)
        centroids = vectors.fit(points, lists).centroids
        shares.append(len(vectors.lists_in_reach(points[:500], centroids, vectors.distances(centroids), 0.2)[0]) / 500 / lists)
    assert shares[0] > 2 * shares[1] > 4 * shares[2]


@pytest.mark.parametrize("tile", [vectors.TILE, 3])
def test_near_vectors_match_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(vectors, "TILE", tile)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 12))
    points = np.concatenate([base, base[:20] + rng.normal(scale=0.06, size=(20, 12)), base[:5], 3 * base[5:8]])
    rows = [(i, p.tolist(), i % 40 % 2) for i, p in enumerate(points)]
    odd = [None, [0.0] * 12, [None] + [1.0] * 11, [float("nan")] + [1.0] * 11, [float("inf")] + [1.0] * 11]
    rows += [(100 + i, v, 0) for i, v in enumerate(odd)] + [(200, base[0].tolist(), None)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id bigint, embedding array<float>, label int, id string")
    got = {r.vec_id: r for r in vectors.near_vectors(df).collect()}

    kept = points.astype(np.float32).astype(float)
    unit = kept / np.linalg.norm(kept, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows[:len(points)]])
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    group = np.arange(len(points))
    for _ in points:
        group = np.array([group[n].min() for n in near])
    assert [got[i].n_links for i in range(len(points))] == (near.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(len(points))] == group.tolist()
    assert all((got[r[0]].n_links, got[r[0]].component_id) == (0, r[0]) for r in rows[len(points):])
    assert vectors.near_vectors(df.limit(0)).count() == 0


def test_pipeline_keeps_clean_documents(spark):
    import corpus_pipeline

    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = corpus_pipeline.run(spark, folder)
    assert 0.6 * docs.count() < left.count() < docs.count()
    assert set(left.columns) == (set(docs.columns) - {"text"}) | {"ids"}


def test_pipeline_stages_tell_rows_with_repeated_or_no_ids_apart(spark):
    import corpus_pipeline

    folder, rng = data_dir("sf0.001"), random.Random(8)
    leaked = max((r.text or "" for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()), key=len)
    one, two, three = (" ".join(rng.choices(WORDS, k=80)) for _ in range(3))
    rows = [(7, one), (7, one), (9, one), (None, one), (None, two), (None, leaked), (3, three), (3, leaked + " " + two)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert sorted((r.doc_id or 0, r.text) for r in left.collect() if r.text == one) == [(7, one)]
    left = corpus_pipeline.drop_contaminated(spark, left, folder)
    assert {(r.doc_id, r.text) for r in left.collect()} == {(7, one), (None, two), (3, three)}


def test_pipeline_keeps_columns_of_any_name(spark, tmp_path):
    import corpus_pipeline

    source = data_dir("sf0.001")
    spark.read.parquet(f"{source}/documents.parquet").selectExpr(
        "*", "'a' AS row_key", "1 AS N_Lines", "'b' AS line_bits").write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    own = corpus_pipeline.run(spark, str(tmp_path))
    assert {(r.row_key, r.N_Lines, r.line_bits) for r in own.collect()} == {("a", 1, "b")}
    plain = corpus_pipeline.run(spark, source)
    assert sorted(r.doc_id for r in own.collect()) == sorted(r.doc_id for r in plain.collect())
