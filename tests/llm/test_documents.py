"""Document operators against plain readings of their rules.

All texts are made up for the tests.
"""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import tokenizers
import xxhash

from tablewright.llm import byte_pairs, lines, packing, phrases, piece_scores, simhash, substrings, unigrams

SCHEMA = "doc_id bigint, text string, n_dropped string, ids string, hash string"
CLASHES = ("a", "b", "c")

# The pattern that cuts texts into the pieces in which byte pairs merge.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def texts():
    """Shared lines and passages, near and exact copies, and odd rows."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)] + ["É", "日本", "It's", "x" * 50]
    passage = " ".join(rng.choices(words, k=60))
    shared_line = " Shared LINE that many documents hold, word for word\t"
    found = []
    for i in range(60):
        parts = [" ".join(rng.choices(words, k=rng.randrange(1, 90))) for _ in range(rng.randrange(1, 70))]
        if i % 3 == 0:
            parts.insert(rng.randrange(len(parts) + 1), shared_line)
        if i % 4 == 0:
            parts.append("x " * (i % 5) + passage)
        found.append("\n".join(parts))
    found += [found[0], found[0] + " end", "", None, " \n\n", "one", "a " * 200, None, ""]
    return list(enumerate(found, 1))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, *CLASHES) for i, t in texts], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def library():
    ranks = byte_pairs.read_ranks(byte_pairs.rank_path())
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([(1, "a b c")], "item_id int, text string")
    assert lines.drop_repeated_lines(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert substrings.remove_repeats(none).count() == 0
    assert phrases.contamination(none, items).count() == 0
    assert phrases.contamination(docs, items.limit(0)).where("n_hit > 0").count() == 0
    assert byte_pairs.decode(byte_pairs.encode(none, byte_pairs.rank_path()), byte_pairs.rank_path()).count() == 0


def test_repeated_lines(docs, texts):
    def key(line):
        line = line.strip(" \t\n\x0b\x0c\r")
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line)

    holders = defaultdict(set)
    for i, text in texts:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(i)
    got = {r.doc_id: r for r in lines.drop_repeated_lines(docs).collect()}
    assert sum(r.n_dropped for r in got.values()) > 10
    for i, text in texts:
        every = (text or "").split("\n")
        left = [x for x in every if len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        assert (got[i].n_lines, got[i].n_dropped, got[i].text or "") == (len(every), len(every) - len(left), "\n".join(left))
        assert got[i].hash == "c"


def test_lines_of_repeated_ids_and_hot_lines(spark):
    shared = "this line stands in very many of the documents"
    rows = [(i, f"own text {i}\n{shared}\nlast") for i in range(400)]
    # The second row of document 3 has a line of its own where the first has the shared one.
    rows += [(3, "own text\na line that no other document holds, long enough"), (None, shared), (None, "x")]
    table = spark.createDataFrame([(*r, "a", "b", "c") for r in rows],
                                  "doc_id bigint, text string, N_Lines string, line_bits string, part string")
    held = lines._sorted_lines(table, 40)
    assert held.where("docs > 1").select("part").distinct().count() > 2
    got = lines.drop_repeated_lines(table, counts=False)
    assert got.columns == table.columns
    want = sorted((i or -1, t if i in (None, 399) else t.replace(f"\n{shared}", "")) for i, t in rows)
    assert sorted((r.doc_id or -1, r.text) for r in got.collect()) == want
    assert {(r.N_Lines, r.line_bits, r.part) for r in got.collect()} == {("a", "b", "c")}
    counted = lines.drop_repeated_lines(table)
    assert counted.columns == ["doc_id", "text", "line_bits", "part", "n_lines", "n_dropped"]
    assert counted.agg({"n_dropped": "sum"}).first()[0] == 399


def test_line_removal_runs_without_python_workers(docs):
    plan = lines.drop_repeated_lines(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan


def test_repeated_word_sequences(docs, texts):
    window = 9
    split = {i: (t or "").encode().split() for i, t in texts}
    count = Counter(tuple(w[k:k + window]) for w in split.values() for k in range(len(w) - window + 1))
    got = {r.doc_id: r for r in substrings.remove_repeats(docs, window).collect()}
    for i, words in split.items():
        gone = {k + j for k in range(len(words) - window + 1) if count[tuple(words[k:k + window])] > 1 for j in range(window)}
        left = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        assert (got[i].n_words, got[i].n_removed, got[i].text) == (len(words), len(gone), left)


def test_finer_hash_ranges_give_the_same_repeats(docs, monkeypatch):
    want = sorted((r.doc_id, r.n_removed, r.text) for r in substrings.remove_repeats(docs, 9).collect())
    size, plain = 1 << 20, docs.where("text IS NOT NULL").coalesce(1)
    rows = {}
    monkeypatch.setattr(substrings, "FAN_OUT", 4)
    for per_group in (1 << 18, 1 << 14):
        monkeypatch.setattr(substrings, "BYTES_PER_GROUP", per_group)
        monkeypatch.setattr(substrings, "BYTES_PER_MERGE", 1 << 16)
        rows[per_group] = substrings._probes(plain, 5, min(size // per_group, substrings.FAN_OUT)).count()
        assert substrings._by_hash_range(plain, 5, size).select("part").distinct().count() >= size // per_group
    assert rows[1 << 18] == rows[1 << 14] <= 4 * 4
    monkeypatch.setattr(substrings, "BYTES_PER_GROUP", 1 << 11)
    assert sorted((r.doc_id, r.n_removed, r.text) for r in substrings.remove_repeats(docs, 9).collect()) == want


def test_benchmark_phrases(spark, docs, texts):
    item = " ".join(texts[4][1].split()[3:25]).upper()
    items = spark.createDataFrame([("p", item), ("q", "ONE"), ("r", None), ("s", "..."), ("t", "never seen here")],
                                  "item_id string, text string")
    got = {r.doc_id: r for r in phrases.contamination(docs, items).collect()}
    assert got[5].n_hit >= 20 and "p" in got[5].item_ids
    assert [i for i, r in got.items() if "q" in r.item_ids] == [i for i, t in texts if t == "one"]
    assert len(got) == len(texts) and not any({"r", "s", "t"} & set(r.item_ids) for r in got.values())


def test_words_hit_by_several_items_equal_brute_force(spark):
    rng, size = random.Random(6), phrases.WINDOW_WORDS
    items = [[f"i{k}w{j}" for j in range(25)] for k in range(4)]
    items[3][:12] = items[0][:12]
    texts = []
    for _ in range(30):
        words = []
        for _ in range(rng.randrange(8)):
            item, first = rng.choice(items), rng.randrange(12)
            words += [f"clean{rng.random()}".replace(".", "") for _ in range(rng.randrange(40))]
            words += item[first:first + rng.randrange(8, 14)]
        texts.append(words)
    windows = {tuple(item[k:k + size]) for item in items for k in range(len(item) - size + 1)}
    want = {i: len({k + j for k in range(len(w)) if tuple(w[k:k + size]) in windows for j in range(size)})
            for i, w in enumerate(texts)}
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id bigint, text string")
    queries = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id int, text string")
    assert {r.doc_id: r.n_hit for r in phrases.contamination(docs.coalesce(1), queries.coalesce(1)).collect()} == want


def test_loose_phrases(spark):
    docs = spark.createDataFrame([(1, "the red fox jumps over it"), (2, "the red old fox jumps over it"), (3, "fox red")],
                                 "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "red fox jumps over")], "item_id int, text string")
    index = phrases.build_index(docs)
    assert [r.doc_id for r in phrases.search(index, items).collect()] == [1]
    loose = {r.doc_id: r.exact for r in phrases.search(index, items, slop=1).collect()}
    assert loose == {1: True, 2: False}


def test_fingerprint_groups(docs, texts):
    def fingerprint(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in texts}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert {i: r.print % (1 << 64) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == group


def test_encoding_equals_the_library_and_decodes(docs, texts, library):
    coded = byte_pairs.decode(byte_pairs.encode(docs, byte_pairs.rank_path()), byte_pairs.rank_path())
    got = {r.doc_id: r for r in coded.collect()}
    for i, text in texts:
        assert got[i].ids == library.encode_ordinary(text or "") and got[i].bytes == (text or "").encode()


@pytest.mark.parametrize("letters", ["a", "ab", "thei", "éà日a"])
def test_pieces_of_any_length_merge_alike(library, letters):
    merger = byte_pairs.Merger(byte_pairs.read_ranks(byte_pairs.rank_path()))
    rng = random.Random(1)
    pieces = ["".join(rng.choices(letters, k=n)).encode() for n in (1, 2, 17, 130, 900, 9000)]
    ids, count = merger.encode(pieces)
    for piece, own in zip(pieces, np.split(ids, np.cumsum(count)[:-1])):
        assert own.tolist() == library.encode_ordinary(piece.decode())


def test_packed_sequences_hold_every_token(docs, texts, library):
    length, back, room = 64, defaultdict(dict), 0
    for m in packing.pack_documents(docs, byte_pairs.rank_path(), length).collect():
        ids, positions = (np.frombuffer(x, "<u2").reshape(m.n_sequences, length) for x in (m.ids, m.positions))
        for row, (ends, segments) in enumerate(zip(m.segment_ends, m.segments)):
            room += length - ends[-1]
            assert (ids[row, ends[-1]:] == packing.PADDING).all()
            for a, b, segment in zip(ends, ends[1:], segments):
                back[segment.doc_id][segment.first_token] = ids[row, a:b].tolist()
                assert positions[row, a:b].tolist() == list(range(b - a))
    total = 0
    for i, text in texts:
        want = library.encode_ordinary(text or "")
        total += len(want)
        assert [t for k in sorted(back[i]) for t in back[i][k]] == want
    assert room < 0.05 * total


def test_packing_of_long_white_space_and_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a" + " " * 2_000_000 + "b"), (2, "a  b")], "doc_id bigint, text string")
    rows = packing.pack_documents(docs, byte_pairs.rank_path(), 64).collect()
    longest = max(s.first_token for m in rows for segments in m.segments for s in segments if s.doc_id == 1)
    assert longest > 1000
    assert packing.pack_documents(docs.limit(0), byte_pairs.rank_path()).count() == 0
    # A made-up vocabulary with an id of 17 bits.
    (tmp_path / "ranks").write_bytes(b"YQ== 0\nYg== 70000\n")
    with pytest.raises(ValueError, match="16 bits"):
        packing.pack_documents(docs, str(tmp_path / "ranks"))


def test_best_fit_takes_the_tightest_sequence():
    placed, sequences = packing.best_fit(np.array([7, 6, 3, 4, 10]), 10)
    assert sequences == 3 and placed[0] == placed[2] and placed[1] == placed[3]


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_token_counts_equal_the_library(byte_fallback):
    scores = {"▁": -2.0, "a": -3.0, "b": -3.0, "ab": -5.0, "ba": -6.0, "▁a": -5.0, "aba": -8.0, "c": -1.0, "bc": -4.0}
    vocabulary = [("<unk>", -8.0), *((f"<0x{i:02X}>", -8.0) for i in range(256 * byte_fallback)), *scores.items()]
    whole = tokenizers.Tokenizer(tokenizers.models.Unigram(vocabulary, 0, byte_fallback))
    counter, rng = unigrams.UnigramCounter(scores, byte_fallback), random.Random(2)
    for _ in range(3000):
        word = "▁" + "".join(rng.choices("aabbcé日", k=rng.randrange(12)))
        assert counter.count(word) == len(whole.encode(word).ids)


def test_token_counts_of_rows(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], unigrams.MODEL_FILE)
    got = {r.doc_id: r.n_tokens for r in unigrams.count_tokens(docs, path).collect()}
    assert len(got) == len(texts) and all((got[i] == 0) == (not t) for i, t in texts)
    assert got[1] == got[61]


def test_expected_pieces_equal_brute_force():
    chance = {"a": 0.2, "b": 0.1, "ab": 0.3, "ba": 0.1, "aba": 0.2, "bb": 0.1}
    times = {"a": 3, "abab": 5, "bbaba": 2, "abbabaab": 7}

    def cuts(text):
        return [[p, *rest] for p in chance if text.startswith(p) for rest in cuts(text[len(p):])] if text else [[]]

    want = Counter()
    for text, n in times.items():
        weights = [np.prod([chance[p] for p in cut]) for cut in cuts(text)]
        for cut, weight in zip(cuts(text), weights):
            want.update({p: n * k * weight / sum(weights) for p, k in Counter(cut).items()})
    ways = piece_scores.Segmentations(*piece_scores.prefix_tree(list(chance)))
    got = ways.expected(pa.array(list(times)), np.array(list(times.values())), np.log(list(chance.values())))
    assert got * piece_scores.UNIT == pytest.approx([want[p] for p in chance], abs=0.01)


def test_token_counts_of_whole_texts_equal_the_library(spark):
    rng, common = random.Random(3), "information government people because through company years system other world".split()
    texts = [" ".join(rng.choices(common, k=40)) for _ in range(50)]
    texts += ["", " two  spaces", "line\nbreak, (marks)", "日本 é▁x 🙂🙂", "people", "▁people "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], unigrams.MODEL_FILE)
    got = {r.doc_id: r.n_tokens for r in unigrams.count_tokens(docs, path).collect()}
    assert all(got[i] == 40 for i in range(50))

    scores = piece_scores.fit_scores(docs, unigrams.read_vocabulary(path)[0])
    least = min(scores.values())
    vocabulary = [("<unk>", least), *((f"<0x{i:02X}>", least) for i in range(256)), *scores.items()]
    whole = tokenizers.Tokenizer(tokenizers.models.Unigram(vocabulary, 0, True))
    whole.pre_tokenizer = tokenizers.pre_tokenizers.Metaspace()
    assert got == {i: len(whole.encode(t).ids) for i, t in enumerate(texts)}
