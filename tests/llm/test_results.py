"""What the document jobs return for a small folder of tables, against plain Python.

All texts, labels and vectors are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
import xxhash

from tablewright.llm import (byte_pairs, lines, packing, phrases, quality, simhash, substrings, toxicity, unigrams,
                             vectors)
from tests.llm.test_documents import SPLIT_PATTERN

WORDS = [f"{a}{b}{c}" for a in "bdfklmnprst" for b in "aeiou" for c in ("n", "r", "st", "ling")]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """400 documents: every second one of low quality, every third one toxic, with repeated parts."""
    rng, folder = random.Random(9), str(tmp_path_factory.mktemp("documents"))
    passage, item = " ".join(rng.choices(WORDS, k=50)), " ".join(rng.choices(WORDS, k=14))
    texts = []
    for i in range(400):
        sentences = [" ".join(rng.choices(WORDS, k=9)).capitalize() + "." for _ in range(12)]
        sentences[rng.randrange(12)] += " You grobnik." if i % 3 == 0 else " You there."
        text = " ".join(sentences) + ("!!! $$$ ###" * 9 if i % 2 else "")
        text += f"\n  {passage[:60].upper()}  \n" * (i % 40 == 1) + passage * (i % 50 == 2) + f" ({item}) " * (i % 70 == 3)
        texts.append(text)
    texts += [texts[5], "", None]
    docs = list(enumerate(texts))
    labels = [(i, int(i % 2 == 0), int(i % 3 == 0)) for i in range(400)]
    points = np.random.default_rng(1).normal(size=(60, 8))
    points[50:] = points[:10] * 2
    spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("a", item), ("b", "never " * 12)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, p.tolist(), i % 2) for i, p in enumerate(points)],
                          "vec_id bigint, embedding array<float>, label int").write.parquet(f"{folder}/embeddings.parquet")
    return folder, docs, item


@pytest.mark.parametrize("job,folds,held,bar,label", [
    (quality.quality_scores, 5, 0, 0.3, lambda i: i % 2 == 0), (toxicity.toxicity_scores, 3, 1, 0.7, lambda i: i % 3 == 0)])
def test_scores_of_held_out_documents(spark, tables, job, folds, held, bar, label):
    folder, docs, _ = tables
    got = {r.doc_id: r for r in job(spark, folder).collect()}
    assert sorted(got) == [i for i, _ in docs]
    for i, r in got.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % folds == held)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= bar)
    right = [r.predicted == label(i) for i, r in got.items() if r.held_out and i < 400]
    assert len(right) > 50 and np.mean(right) > 0.95


def test_line_digests(spark, tables):
    folder, docs, _ = tables

    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").lower()

    holders = defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(i)
    dropped = 0
    for r in lines.line_dedup_digests(spark, folder).collect():
        every = (docs[r.doc_id][1] or "").split("\n")
        left = [x for x in every if len(holders[key(x)]) < 5 or max(holders[key(x)]) == r.doc_id]
        dropped += r.n_dropped
        assert (r.n_lines, r.n_dropped, r.kept_sha256) == (len(every), len(every) - len(left), sha("\n".join(left)))
    assert dropped == 9


def test_repeat_removal_digests(spark, tables):
    folder, docs, _ = tables
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in docs}
    count = Counter(tuple(w[k:k + 35]) for w in words.values() for k in range(len(w) - 34))
    for r in substrings.repeat_removal_digests(spark, folder).collect():
        own = words[r.doc_id]
        gone = {k + j for k in range(len(own) - 34) if count[tuple(own[k:k + 35])] > 1 for j in range(35)}
        assert (r.n_words, r.n_removed) == (len(own), len(gone))
        assert r.kept_sha256 == sha(" ".join(w for k, w in enumerate(own) if k not in gone))


def test_contamination_report(spark, tables):
    folder, docs, item = tables
    windows = {tuple(item.split()[k:k + 10]) for k in range(5)}
    for r in phrases.contamination_report(spark, folder).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (docs[r.doc_id][1] or "").lower())
        hit = {k + j for k in range(len(words)) if tuple(words[k:k + 10]) in windows for j in range(10)}
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(words), len(hit), int(bool(hit)), bool(hit))
        assert r.items_sha256 == sha("a" if hit else "")


def test_fingerprint_groups(spark, tables):
    folder, docs, _ = tables
    prints = {}
    for i, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = dict.fromkeys(prints)
    for i in prints:
        group[i] = min(j for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.fingerprint_groups(spark, folder).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints} and group[400] == 5


def test_token_digests_counts_and_packing(spark, tables):
    folder, docs, _ = tables
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks=byte_pairs.read_ranks(byte_pairs.rank_path()))
    ids = {i: library.encode_ordinary(t or "") for i, t in docs}
    for r in byte_pairs.token_digests(spark, folder).collect():
        assert r.n_tokens == len(ids[r.doc_id]) and r.ids_sha256 == sha(" ".join(map(str, ids[r.doc_id])))
        assert r.decoded_sha256 == sha(docs[r.doc_id][1] or "")
    packed = packing.packed_documents(spark, folder).collect()
    assert sum(ends[-1] for m in packed for ends in m.segment_ends) == sum(map(len, ids.values()))
    counts = {r.doc_id: r.n_tokens for r in unigrams.document_token_counts(spark, folder).collect()}
    assert counts[400] == counts[5] > 0 == counts[401] == counts[402] and len(counts) == len(docs)
    assert os.path.basename(byte_pairs.rank_path()) == byte_pairs.RANK_FILE


def test_vector_groups(spark, tables):
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.vector_groups(spark, tables[0]).collect()}
    want = {i: (int(i < 10), i, True) for i in range(50)} | {i: (1, i - 50, False) for i in range(50, 60)}
    assert got == want
