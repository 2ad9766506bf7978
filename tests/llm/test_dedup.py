"""Line, passage and near-duplicate removal against plain versions of the same rules."""

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from quotelake.llm import minhash, simhash, substring_dedup
from quotelake.llm.line_dedup import drop_repeated_lines
from quotelake.llm.substring_dedup import remove_copied_passages
from tests.llm.rows import LOWER, by_id, documents, table, words


def test_repeated_lines_stay_only_in_the_last_document(spark):
    texts = documents()
    space = " \t\n\v\f\r"
    holders = {}
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders.setdefault(line.strip(space).translate(LOWER), set()).add(i)

    def stays(i, line):
        key = line.strip(space).translate(LOWER)
        return len(key) < 20 or len(holders[key]) < 3 or max(holders[key]) == i

    expected = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if stays(i, line)]
        expected[i] = (None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept))
    docs = table(spark, texts)
    result = drop_repeated_lines(spark, docs)
    assert result.columns == [*docs.columns, "n_dropped"]
    assert by_id(result, "text", "n_lines", "n_dropped") == expected
    assert sum(x[2] for x in expected.values()) >= 8


def test_very_long_texts_lose_repeated_lines(spark):
    lines = [f"entry number {k} of a very long listing" for k in range(100_000)]
    texts = {k: "\n".join(lines[:50_000] + [f"only in text {k}"] + lines[50_000:]) for k in range(3)}
    found = by_id(drop_repeated_lines(spark, table(spark, texts)), "text", "n_lines", "n_dropped")
    assert found == {0: ("only in text 0", 100_001, 100_000), 1: ("only in text 1", 100_001, 100_000), 2: (texts[2], 100_001, 0)}


def test_copied_passages_go_from_the_later_document(spark):
    texts = documents()
    first = {}
    lists = {i: words(t, fold=False) for i, t in texts.items()}
    for i in sorted(lists):
        for k in range(len(lists[i]) - 12):
            first.setdefault(tuple(lists[i][k:k + 13]), i)
    expected = {}
    for i, own in lists.items():
        gone = {k + j for k in range(len(own) - 12) if first[tuple(own[k:k + 13])] < i for j in range(13)}
        expected[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    result = remove_copied_passages(spark, table(spark, texts)).cache()
    assert by_id(result, "n_words", "n_removed", "text") == expected
    assert sum(x[1] for x in expected.values()) > 100
    for i, factors in by_id(result, "factors").items():
        for factor in factors[0]:
            passage = tuple(lists[i][factor.start:factor.start + 13])
            assert factor.source < i and factor.end - factor.start >= 13 and first[passage] == factor.source


def test_documents_that_share_an_id_do_not_remove_each_other(spark):
    text = " ".join(f"w{k}" for k in range(20))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text + " more"), (2, text)], "doc_id long, text string")
    removed = sorted((r.doc_id or 0, r.n_removed) for r in remove_copied_passages(spark, docs).collect())
    assert removed == [(0, 0), (1, 20), (1, 20), (2, 20)]


@pytest.mark.parametrize("check", [1, 8])
def test_copied_passages_with_longer_hashes(spark, monkeypatch, check):
    texts = documents()
    expected = by_id(remove_copied_passages(spark, table(spark, texts)), "n_removed", "text")
    monkeypatch.setattr(substring_dedup, "check_bytes", lambda size: check)
    assert by_id(remove_copied_passages(spark, table(spark, texts)), "n_removed", "text") == expected


def test_windows_with_equal_first_hashes_are_told_apart():
    hashes, second, docs = np.array([5, 5, 5, 9, 5], np.uint64), np.array([1, 2, 1, 1, 2], np.uint64), np.array([4, 1, 6, 8, 3])
    none = substring_dedup.NO_SOURCE
    assert substring_dedup.least_documents(hashes, second, docs).tolist() == [none, none, 4, none, 1]
    assert [substring_dedup.check_bytes(n) for n in (0, 10**8, 3 * 10**10, 10**14)] == [0, 0, 1, 4]


def test_a_passage_of_every_document_reaches_the_index_once_a_group():
    passage = " ".join(f"w{k}" for k in range(13))
    group = pa.table({"group": pa.array([0] * 500, pa.int32()), "doc_id": range(500), "text": [passage] * 500})
    sent = substring_dedup._index_entries(13, 4, 0)(group)
    assert [len(x) for x in sent.column("hashes").to_pylist()] == [substring_dedup.HASH_BYTES]


def fingerprint(text):
    own = words(text)
    shingles = [" ".join(own[k:k + 4]) for k in range(max(1, len(own) - 3))] if own else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark):
    texts = documents()
    prints = {i: fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in range(len(prints)):
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    result = by_id(simhash.near_duplicates(spark, table(spark, texts), shingle=4, most_bits=4), "fingerprint", "component_id")
    assert {i: (r[0] % 2**64, r[1]) for i, r in result.items()} == {i: (prints[i], group[i]) for i in prints}


def test_fingerprints_within_four_bits_share_a_key():
    rng = np.random.default_rng(1)
    one = rng.integers(0, 2**64, 4000, dtype=np.uint64)
    other = one.copy()
    for k in range(len(one)):
        for bit in rng.choice(64, k % 5, replace=False):
            other[k] ^= np.uint64(1) << np.uint64(bit)
    keys = [[set() for _ in one] for _ in range(2)]
    for found, prints in zip(keys, (one, other)):
        for key, at in zip(*simhash.fuzzy_keys(prints)):
            found[at].add(key)
    assert all(a & b for a, b in zip(*keys))


def test_too_many_fingerprints_of_one_key_are_compared_in_parts(monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 7)
    prints = np.unique(np.random.default_rng(2).integers(0, 2**9, 60, dtype=np.uint64))
    keys = np.where(np.arange(len(prints)) < 40, 1, 2)
    batches = [pa.record_batch({"key": keys[k:k + 5], "fingerprint": prints[k:k + 5].view(np.int64)}) for k in range(0, len(prints), 5)]
    links, parts = [], []
    for batch in simhash._link_rows(1)(iter(batches)):
        for row in batch.to_pylist():
            links += [(row["a"], row["b"])] if row["members"] is None else []
            parts += [row] if row["members"] is not None else []
    pairs = [(a["members"], b["members"]) for a in parts for b in parts if a["key"] == b["key"] and a["block"] < b["block"]]
    for batch in simhash._block_pairs(1)(iter([pa.record_batch({"members": [a for a, _ in pairs], "others": [b for _, b in pairs]})])):
        links += [(r["a"], r["b"]) for r in batch.to_pylist()]

    def roots(linked):
        root = {int(p): int(p) for p in prints}
        for _ in root:
            for a, b in linked:
                root[a] = root[b] = min(root[a], root[b])
        return root

    near = [(int(a), int(b)) for i, a in enumerate(prints) for j, b in enumerate(prints) if keys[i] == keys[j] and int(a ^ b).bit_count() <= 1]
    assert roots(links) == roots(near)


def test_distance_beyond_the_code_is_refused(spark):
    with pytest.raises(ValueError):
        simhash.near_duplicates(spark, table(spark, {1: "a"}), most_bits=5)


def shingles(text, size):
    own = words(text)
    return {tuple(own[k:k + size]) for k in range(max(1, len(own) - size + 1))} if own else set()


@pytest.mark.parametrize("block", [minhash.BLOCK, 300])
def test_groups_of_shingle_sets_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK", block)
    texts = documents()
    long = texts[4].split() * 3
    texts |= {1000 + k: " ".join(long[:k] + [f"new{k}"] + long[k + 1:]) for k in range(0, len(long), 7)}
    sets = {i: shingles(t, 5) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in range(5):
        for i, own in sets.items():
            group[i] = min([group[i], *(group[j] for j, s in sets.items() if own and 100 * len(own & s) >= 85 * len(own | s))])
    result = by_id(minhash.near_duplicate_sets(spark, table(spark, texts), shingle=5, percent=85), "n_shingles", "component_id")
    assert result == {i: (len(sets[i]), group[i]) for i in texts}
    assert len(set(group.values())) < len(texts) - 20


def test_shingle_sets_with_missing_ids_repeated_rows_and_no_rows(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(None, text), (7, text), (7, text), (9, "ONE two three four five six seven"), (None, None), (3, " ")], "doc_id int, text string")
    found = sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in minhash.near_duplicate_sets(spark, docs).collect())
    assert found == [("3", 0, 3), ("7", 3, 7), ("7", 3, 7), ("9", 3, 7), ("None", 0, None), ("None", 3, 7)]
    assert minhash.near_duplicate_sets(spark, docs.limit(0)).count() == 0
