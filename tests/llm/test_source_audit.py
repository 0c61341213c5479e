"""The source audit against direct sums over all words, also when words are spread over many shards."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from caseframe.llm import source_audit


def direct(rows, min_docs, top):
    """All rows of the audit, from (text, lang, source) rows."""
    counts, docs = {}, {}
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered))
        counts.setdefault((lang, source), Counter()).update(words)
        docs.setdefault(lang, Counter()).update(words.keys())
    out = []
    for lang, seen in docs.items():
        kept = [t for t, n in seen.items() if n >= min_docs]
        sources = [s for g, s in counts if g == lang]

        def shares(of):
            total = sum(of[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (of[t] + 2) // total for t in kept}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        own = {s: shares(counts[lang, s]) for s in sources}
        common = shares(sum((counts[lang, s] for s in sources), Counter()))
        for source in sources:
            pairs = [(-sum(apart(own[source][t], own[o][t]) for t in kept), o.encode()) for o in sources if o != source]
            more = [(-apart(own[source][t], common[t]), t.encode()) for t in kept
                    if counts[lang, source][t] and own[source][t] > common[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(more)[:top])):
                out += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("places", [1 << 20, 8])
def test_equals_direct_sums(spark, monkeypatch, places):
    """Made-up documents with null and empty columns, repeated rows, ties, and a language with one source."""
    monkeypatch.setattr(source_audit, "PLACES", places)
    random.seed(4)
    words = ["Case", "case", "Été", "été", "x1y", "of", "the", "ab", "日本", "ǅ"]
    rows = [(" ".join(random.choices(words[:random.randrange(2, 11)], k=random.randrange(0, 30))),
             random.choice(["en", "de", None]), random.choice(["a", "b", "é", None])) for _ in range(80)]
    rows += rows[:5] + [(None, "en", "no words"), ("1 2 3", "fr", "only"), ("", "it", "x"), ("", "it", "y")]
    docs = spark.createDataFrame([(*r, 1, "t") for r in rows], "text string, lang string, source string, n long, term string")
    got = source_audit.audit_sources(docs.repartition(3), min_docs=3, top=4).collect()
    assert sorted(map(tuple, got)) == direct(rows, 3, 4)
    assert source_audit.audit_sources(docs.limit(0)).count() == 0


def test_shares_are_exact_for_large_counts():
    counts, total = np.array([2, 10**14 + 7, 4 * 10**14]), np.array([5 * 10**14 + 1] * 3)
    assert source_audit.shares(counts, total).tolist() == [1 + 10**9 * c // t for c, t in zip(counts.tolist(), total.tolist())]
