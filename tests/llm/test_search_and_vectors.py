"""Personal data, ranked search and whitening against plain readings of their rules.

All texts, numbers and vectors are made up for the tests.
"""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tablewright.llm import personal_data, ranking, whitening

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def luhn(digits):
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def plain_spans(text):
    """The plain patterns as they are stated, with any amount of backtracking."""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(part) <= 255 for part in m.group().split("."))]
    for kind, pattern, low, high, check in (("card", r"[0-9]([\x20-]?[0-9])+", 16, 19, luhn),
                                            ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 8, 15, bool)):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if low <= len(digits) <= high and check(digits):
                found.append((kind, *m.span()))
    return found


def test_plain_patterns_equal_their_statement():
    rng, total = random.Random(1), 0
    parts = ["1", "22", ".", "@", "a", "b.c", " ", "-", "+", "(", ")", "é", "4111111111111111", "0", "_", "255", "300", "𝟙"]
    for _ in range(20000):
        text = "".join(rng.choices(parts, k=rng.randrange(25)))
        want = plain_spans(text)
        total += len(want)
        assert list(personal_data.plain_matches(text)) == want
        spans = personal_data.find_spans(text)
        assert [(s.kind, s.start, s.end) for s in spans if s.plain] == want
        added = sorted((s.start, s.end) for s in spans if not s.plain)
        assert all(a[1] <= b[0] for a, b in zip(added, added[1:]))
        assert not any(a < high and low < b for a, b in added for _, low, high in want)
    assert total > 1000


def test_checks_and_context_add_spans():
    def kinds(text):
        return [(s.kind, text[s.start:s.end]) for s in personal_data.find_spans(text)]

    assert kinds("+1 (873) 555-4781 4111111111111111") == [("card", "4111111111111111"), ("phone", "+1 (873) 555-4781")]
    assert kinds("1 873 4111111111111112") == []
    assert kinds("IBAN DE89 3704 0044 0532 0130 00.") == [("iban", "DE89 3704 0044 0532 0130 00")]
    assert kinds("IBAN DE88 3704 0044 0532 0130 00.") == []
    assert kinds("call (212) 555-0199") == [("phone", "(212) 555-0199")] and kinds("size (212) 555-0199") == []


@pytest.mark.parametrize("part", ["1", "a", "1 ", "+1", "@a", "1.", "AB12", "a@", "+1((", "(", "1-"])
def test_long_runs_take_linear_time(part):
    assert isinstance(personal_data.find_spans(part * 300_000), list)


def test_personal_data_report(spark, tmp_path):
    texts = [None, "", "a@b.c and 10.0.0.1, é x@y.org", "card 4111 1111 1111 1111 +49 30 1234567", "a@b.c"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(4, "twice", "x"), (None, "a@b.c", "x")]
    spark.createDataFrame(rows, "doc_id bigint, text string, spans string").write.parquet(f"{tmp_path}/documents.parquet")
    got = defaultdict(list)
    for r in personal_data.personal_data_report(spark, str(tmp_path)).collect():
        got[r.doc_id].append(r)
    assert len(got[4]) == 2 and len(got[None]) == 1
    for i, text in enumerate(texts[:4]):
        want = plain_spans(text or "")
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        row = got[i][0]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [
            sum(k == kind for k, _, _ in want) for kind in ("email", "ip", "card", "phone")]
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest() and row.spans == listed
    assert personal_data.find_personal_data(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def ranked(docs, items, top):
    bags = [(i, Counter(terms(t)), len(terms(t))) for i, t in docs if terms(t)]
    total = sum(n for *_, n in bags)
    held = Counter(w for _, bag, _ in bags for w in bag)
    found = []
    for item, text in items:
        scores = []
        for i, bag, n in bags:
            m = 75 + (25 * n * len(bags)) // total
            score = sum(math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * held[w] + 1)))
                        * (10 ** 9 * bag[w] // (1000 * bag[w] + 12 * m)) for w in terms(text) if w in bag)
            scores += [(-score, i)] * (score > 0)
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found)


def test_ranking_equals_brute_force(spark, monkeypatch):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(40)] + ["É", "日本", "X1"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(30)))) for i in range(300)]
    docs += [(1000 - i, "W1, w2; w3") for i in range(50)] + [(400, None), (401, ""), (402, " .. "), (403, "w1 " * 5000)]
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 9)))) for i in range(30)]
    items += [(30, None), (31, "unseen"), (32, "w1 w2 w3"), (33, "w5 w5 W5")]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id bigint, text string, score int, bag string").repartition(5)
    queries = spark.createDataFrame(items, "item_id int, text string")
    want = ranked(docs, items, 20)
    assert sorted(tuple(r) for r in ranking.rank_documents(table, queries).collect()) == want
    monkeypatch.setattr(ranking, "MAX_QUERY_BYTES", 300)
    monkeypatch.setattr(ranking, "ITEMS_PER_BLOCK", 4)
    monkeypatch.setattr(ranking, "CELLS", 100)
    assert sorted(tuple(r) for r in ranking.rank_documents(table, queries).collect()) == want


def test_ranking_of_empty_tables_and_unnamed_documents(spark):
    docs = spark.createDataFrame([(None, "a b"), (5, "a b"), (5, "a b"), (6, "c")], "doc_id bigint, text string")
    items = spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert [r.doc_id for r in ranking.rank_documents(docs, items).orderBy("rank").collect()] == [5, 5, None]
    assert ranking.rank_documents(docs.limit(0), items).count() == 0
    assert ranking.rank_documents(docs, items.limit(0)).count() == 0


def test_long_items_are_summed_exactly():
    texts = ["a b " + "a " * 400_000]
    vocabulary, (block,) = ranking.read_items(texts)
    import pyarrow as pa
    bag = pa.array([np.array([[0, 3], [1, 1]], "<i4").tobytes()], pa.binary())
    weights = np.array([30_001, 29_999])
    value = [int(w) * (10 ** 9 * c // (1000 * c + 12 * 75)) for w, c in zip(weights, (3, 1))]
    assert ranking.score_bags(bag, np.array([75]), weights, block)[0, 0] == int(np.dot(value, block.times[:, 0].astype(object)))


def test_whitened_vectors_equal_numpy(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(3)
    points = (rng.normal(size=(200, 20)) @ rng.normal(size=(20, 20))).astype(np.float32)
    points[150:] = points[0]
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)]
    odd = [None, [], [None] * 20, [float("nan")] * 20, [float("inf")] * 20, [1.0]]
    rows += [(500 + i, v, "x") for i, v in enumerate(odd)]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, row string").repartition(3).write.parquet(
        f"{tmp_path}/embeddings.parquet")
    got = defaultdict(dict)
    for r in whitening.whitened_embeddings(spark, str(tmp_path)).collect():
        got[r.vec_id][r.component] = r
    assert sorted(got) == list(range(200)) and all(sorted(g) == list(range(1, 17)) for g in got.values())

    fixed = np.floor(64 * points.astype(float)).astype(np.int64) + 1_000_000
    distinct = np.unique(fixed, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    want = ((fixed - sums / n) @ axes / np.sqrt(variances))[:, ::-1][:, :16]
    have = np.array([[got[i][c].whitened for c in range(1, 17)] for i in range(200)])
    assert np.abs(have * np.sign((have * want).sum(axis=0)) - want).max() < 1e-8
    for i in range(200):
        row = got[i][2]
        assert (row.n, row.deviation) == (n, int(((n * fixed[i] - sums) ** 2).sum()))
        assert row.explained == pytest.approx(variances[-2] / variances.sum()) and row.identity_error < 1e-9


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([([1.0, 2.0],)] * 3, "vector array<double>")
    assert whitening.fit(same).axes.shape == (2, 0) and whitening.fit(same.limit(0)).axes.shape == (0, 0)
    line = whitening.fit(spark.createDataFrame([([1.0, 2.0],), ([2.0, 4.0],)], "vector array<double>"))
    assert line.explained.tolist() == pytest.approx([1.0]) and line.variances.tolist() == pytest.approx([1.25])
