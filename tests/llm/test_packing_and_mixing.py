"""Packing against direct tokenization; mixing against its targets and bounds."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from caseframe.llm.mixing import mix_sources, mixed_documents, permute, targets
from caseframe.llm.packing import hilbert_key, pack_documents


def test_neighbours_on_the_curve_are_neighbours_in_space():
    order = 3
    grid = np.array(np.meshgrid(*[range(1 << order)] * 3)).reshape(3, -1).T
    key = hilbert_key(grid, order)
    assert sorted(key) == list(range(len(grid)))
    assert (np.abs(np.diff(grid[np.argsort(key)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("size", [16, 2048])
def test_each_id_is_packed_once(make_docs, odd_texts, tokenizer, tokenizer_file, size):
    with open(tokenizer_file, encoding="utf-8") as file:
        rows = pack_documents(make_docs(odd_texts), file.read(), size).collect()
    found, sequences = defaultdict(bytes), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start * 4 == len(found[r.doc_id]) and len(r.ids) == 4 * r.length
        found[r.doc_id] += r.ids
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(odd_texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(found[i], "<u4").tolist() == ids
        assert {r.doc_tokens for r in rows if r.doc_id == i} == {len(ids)}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == size or end & (end - 1) == 0


def test_repeated_rows_and_empty_tables_are_packed(make_docs, tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        description = file.read()
    rows = pack_documents(make_docs(["one two", "one two", "x"], ids=[1, 1, None]), description).collect()
    assert len(rows) >= 3 and len({zlib.crc32(r.ids) for r in rows if r.doc_id == 1 and r.length == 3}) <= 1
    assert pack_documents(make_docs(["x"]).where("false"), description).count() == 0


def test_targets_stop_at_the_limit_and_share_the_rest():
    got = targets([100, 10, 1000, 0], [3, 1, 2, 3], 1.5, 2)
    assert got == pytest.approx([200, 20, 1445, 0])


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000])
def test_permutations_are_complete(size):
    for key in (1, 2**63 + 5):
        assert sorted(permute(np.arange(size), size, np.full(size, key, np.uint64))) == list(range(size))


@pytest.fixture(scope="module")
def sources():
    rng = random.Random(2)
    texts = [(" ".join(f"w{i}" for i in range(rng.randrange(1, 900))), rng.choice(["b", "a", "a", "a", "z", None]))
             for _ in range(400)]
    return texts + [(None, "a"), ("", "empty"), (" \n", "z")]


def test_mix_meets_its_targets(make_docs, sources):
    rows = mix_sources(make_docs(sources), block_words=64).documents.collect()
    assert len(rows) == len(sources)
    names = ["a", "b", "empty", "z", None]
    sizes = [sum(len((t or "").split()) for t, s in sources if s == n) for n in names]
    goal = dict(zip(names, targets(sizes, [3, 1, 2, 3, 1], 1.5, 2)))
    taken = defaultdict(int)
    for r in rows:
        text, source = sources[r.doc_id]
        assert r.size == len((text or "").split()) and r.taken <= 2 * r.size
        assert r.source_size == sizes[names.index(source)] and r.target == pytest.approx(goal[source])
        taken[source] += r.taken
    for name in names:
        assert abs(taken[name] - goal[name]) <= 128


def test_mix_does_not_depend_on_partitions(make_docs, sources):
    docs = make_docs(sources)
    one, many = (mix_sources(d, block_words=64).documents for d in (docs.coalesce(1), docs.repartition(7)))
    assert one.exceptAll(many).count() == 0


def test_rows_without_an_id_of_their_own_are_mixed_one_by_one(make_docs):
    texts = [" ".join(f"{name}{i}" for i in range(size)) for name, size in (("a", 700), ("b", 90), ("c", 300))]
    ids = [None, None, *[4] * 6]
    rows = mixed_documents(make_docs(texts[:2] + texts[2:] * 6, ids=ids), block_words=64).collect()
    assert 0 < len(rows) <= len(ids)
    assert abs(sum(len(r.text.split()) for r in rows) - 1.5 * (700 + 90 + 6 * 300)) <= 64
    for r in rows:
        text = next(t for t in texts if t[0] == r.text[0])
        assert set(r.text.split()) <= set(text.split()) and len(r.text.split()) <= 2 * len(text.split())


def test_mixed_texts_hold_the_words_taken(make_docs, sources):
    docs = make_docs(sources)
    taken = {r.doc_id: r.taken for r in mix_sources(docs, block_words=64).documents.collect() if r.taken}
    mixed = mixed_documents(docs, block_words=64)
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    assert {r.doc_id: len(r.text.split()) for r in rows} == taken
    for r in rows:
        assert set(r.text.split()) <= set(sources[r.doc_id][0].split()) and r.n_chars == len(r.text)
    assert mix_sources(docs.where("false")).documents.count() == 0


def test_many_small_sources_meet_their_targets(make_docs):
    """300 made-up sources of 70 words each, dealt to several shards."""
    docs = make_docs([(" ".join(f"w{i}" for i in range(35)), f"s{n // 2:03}") for n in range(600)])
    mix = mix_sources(docs, shard_blocks=5000)
    by_source = defaultdict(int)
    for r in mix.documents.collect():
        by_source[r.doc_id // 2] += r.taken
        assert r.taken <= 2 * r.size
    goals = targets([70] * 300, [3, 1, 2] * 100, 1.5, 2)
    assert all(abs(by_source[n] - goal) <= 2 for n, goal in enumerate(goals))


def test_shards_hold_each_slot_once_in_the_sources_shares(make_docs, sources):
    mix = mix_sources(make_docs(sources), block_words=8, shard_blocks=100)
    slots = {(r.source_no, r.slot): r.shard for r in mix.pieces.collect()}
    pieces = mix.pieces.groupBy("source_no", "slot").agg({"shard": "max", "words": "sum"}).collect()
    assert len(pieces) == len(slots) and max(slots.values()) >= 3
    of_shard = defaultdict(int)
    for (source, _), shard in slots.items():
        of_shard[shard] += 1
    assert all(0.6 < n * len(of_shard) / len(slots) < 1.4 for n in of_shard.values())
    for source in {s for s, _ in slots}:
        assert sorted(slot for s, slot in slots if s == source) == list(range(sum(s == source for s, _ in slots)))
