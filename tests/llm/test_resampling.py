"""Importance resampling against a direct count of word runs, and its draw on planted documents."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from caseframe.llm.resampling import importance_sample, scan

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs_of(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i:i + n]).encode() for n in range(1, longest + 1) for i in range(len(words) - n + 1)], len(words)


@pytest.mark.parametrize("longest", [1, 3])
def test_scores_and_draw_equal_a_direct_count(make_docs, odd_texts, longest):
    random.seed(2)
    some = "the case was closed in May and a new one opened Élan naïve x1 2024 of".split()
    texts = [*odd_texts, *(" ".join(random.choices(some, k=random.randrange(5, 60))) for _ in range(60))]
    target = ["the case was closed", None, "A new one opened, 2024!"]
    got = importance_sample(make_docs(texts), make_docs(target), percent=15, longest=longest, buckets=50).collect()

    def held(all_texts):
        return Counter(crc32(run) % 50 for text in all_texts for run in runs_of(text, longest)[0])

    own, wanted = held(texts), held(target)
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (own.total() + 50) / ((own[b] + 1) * (wanted.total() + 50))))
            for b in range(50)]
    want = []
    for number, text in enumerate(texts):
        runs, words = runs_of(text, longest)
        weight = sum(gain[crc32(run) % 50] for run in runs) // len(runs) if runs else 0
        draw = (int(hashlib.sha256(f"2024:{number}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        want.append([number, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log(draw))), None, words])
    long_enough = sorted((r for r in want if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(long_enough[:15 * len(long_enough) // 100], 1):
        row[4] = rank
    assert sorted(map(tuple, got)) == sorted(tuple(r[:5]) for r in want)


def test_crcs_of_runs_are_put_together_from_words():
    texts = [b"One two  three", b"", "Ünder x y".encode()]
    crcs, owner, words = scan(texts, 3)
    assert words.tolist() == [3, 0, 3]
    for number, text in enumerate(texts):
        assert sorted(crcs[owner == number].tolist()) == sorted(map(crc32, runs_of(text.decode(), 3)[0]))


def test_equal_ids_empty_tables_and_likeness(make_docs):
    """Made-up texts: the half that talks like the target is drawn more often."""
    like, unlike = "solve the equation for x and show each step " * 4, "buy cheap watches online now best price here " * 4
    docs = make_docs([like] * 300 + [unlike] * 300)
    target = make_docs(["solve the equation and show a step"] * 200)
    drawn = importance_sample(docs, target).where("rank is not null").collect()
    assert len(drawn) == 60 and sum(r.doc_id < 300 for r in drawn) > 45
    same = importance_sample(make_docs([like] * 20, ids=[None] * 20), target).where("rank is not null").collect()
    assert sorted(r["rank"] for r in same) == [1, 2]
    assert importance_sample(docs.limit(0), target).count() == 0
    assert importance_sample(docs, target.limit(0)).count() == 600
