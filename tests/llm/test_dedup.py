"""Exact and near duplicates against direct comparisons of all rows."""

import hashlib
import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from caseframe.llm.exact_dedup import PRINT_BITS, exact_duplicates, rice_decode, rice_encode
from caseframe.llm.fingerprint import simhash
from caseframe.llm.near_dedup import near_duplicates, position_sets
from caseframe.llm.tables import connected_components


@pytest.mark.parametrize("values", [[], [0], [5], [0, 1, 2], [7, 1 << 40, (1 << PRINT_BITS) - 1]])
def test_codes_of_few_numbers_read_back(values):
    assert rice_decode(rice_encode(np.array(values, np.int64))).tolist() == values


def test_codes_of_many_numbers_read_back_and_are_short():
    values = np.unique(np.random.default_rng(3).integers(0, 1 << PRINT_BITS, 5000))
    code = rice_encode(values)
    assert (rice_decode(code) == values).all()
    assert len(code) < 0.9 * len(values) * PRINT_BITS / 8


def test_exact_groups(make_docs, odd_texts):
    texts = odd_texts + ["copy"] * 40 + ["copy "]
    got = {r.doc_id: r for r in exact_duplicates(make_docs(texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        same = [j for j, other in enumerate(texts) if (other or "") == (text or "")]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(same), len(same), i == max(same))
        assert got[i].text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_exact_groups_of_repeated_and_null_ids(make_docs):
    rows = exact_duplicates(make_docs(["t", "t", "t", "u", "v"], ids=[4, 4, None, None, 5])).collect()
    got = sorted((r.doc_id is None, r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows if r.group_size == 3)
    assert got == [(False, 4, 4, 3, True), (False, 4, 4, 3, True), (True, None, 4, 3, False)]
    assert sorted(r.group_size for r in rows) == [1, 1, 3, 3, 3]


def test_empty_tables(make_docs):
    none = make_docs(["x"]).where("false")
    assert exact_duplicates(none).count() == 0
    assert near_duplicates(none).count() == 0


def direct_simhash(text: str, width: int) -> int:
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text)
             .translate({c: " " for c in (9, 10, 11, 12, 13)}).split(" ") if w]
    grams = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints(odd_texts):
    for text in odd_texts:
        assert simhash((text or "").encode(), 4) == direct_simhash(text or "", 4)


@pytest.mark.parametrize("matches", range(1, 9))
def test_position_sets_meet_all_matches(matches):
    sets = position_sets(matches)
    for equal in combinations(range(8), matches):
        assert any(set(s) <= set(equal) for s in sets)


def direct_components(links: dict) -> dict:
    label = {n: n for n in links}
    changed = True
    while changed:
        changed = False
        for node, others in links.items():
            least = min([label[node], *(label[o] for o in others)])
            changed |= least != label[node]
            label[node] = least
    return label


@pytest.mark.parametrize("max_bits", [2, 4])
def test_near_groups(make_docs, odd_texts, max_bits):
    rng = random.Random(5)
    texts = list(odd_texts)
    for _ in range(12):  # made-up words; each text is copied with a word or two changed, in a chain
        words = [rng.choice("abcdefgh") + str(rng.randrange(900)) for _ in range(rng.randrange(30, 300))]
        for _ in range(15):
            words[rng.randrange(len(words))] = "new" + str(rng.randrange(99))
            texts.append(" ".join(words))
    prints = [direct_simhash(t or "", 4) for t in texts]
    links = {i: [j for j, q in enumerate(prints) if (p ^ q).bit_count() <= max_bits] for i, p in enumerate(prints)}
    want = direct_components(links)
    got = {r.doc_id: r for r in near_duplicates(make_docs(texts), 4, max_bits).collect()}
    assert {i: r.component_id for i, r in got.items()} == want
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert 12 < len(set(want.values())) < len(texts) - 30


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    pairs = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 240)] + [(5, 5), (9, 8), (8, 9)]
    rng.shuffle(pairs)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 240)]} | {8: 8, 9: 8}
