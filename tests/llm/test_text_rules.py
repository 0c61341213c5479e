"""Quality rules, site lines, licenses and toxicity against direct counts on made-up texts."""

import random
import re
from importlib.resources import files

import numpy as np
import pytest

from caseframe.llm.licenses import NOTICES, WHOLE_TEXTS, align, scan_licenses
from caseframe.llm.line_dedup import drop_site_lines, html_lines
from caseframe.llm.quality import line_hash, measure, quality_rules, without_lines
from caseframe.llm.toxicity import toxic_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def direct_counts(text: str) -> tuple:
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    places = {}
    for i, w in enumerate(windows):
        places.setdefault(w, []).append(i)
    repeated = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    lines = text.split("\n")
    dup = sum(bool(WORD.search(x)) and x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated)


@pytest.mark.parametrize("seed", range(30))
def test_counts_of_random_texts(seed):
    rng = random.Random(seed)
    text = "".join(rng.choice(["a", "b", "é", "#", "\x1c", "\xa0"]) + rng.choice(["", " ", " ", "\n", "\t"])
                   for _ in range(rng.randrange(300)))
    text += " x y z a b c d e f" * rng.randrange(4)
    got = measure(text.encode())
    assert tuple(got[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == \
        direct_counts(text)


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("aeioustrn") for _ in range(7)) for _ in range(words))


def test_verdicts(make_docs, odd_texts):
    rng = random.Random(4)
    menu, original = prose(rng, 30), "\n".join(prose(rng, 12) for _ in range(5))
    texts = [(prose(rng, 60), "site") for _ in range(60)]
    texts += [(f"{menu}\n{prose(rng, 40)}", "site") for _ in range(15)]  # a menu above own text
    texts += [(f"{menu.upper()}\n{prose(rng, 5)}", "site") for _ in range(15)]  # hardly more than the menu
    texts += [(original + " " + prose(rng, 1), "site") for _ in range(40)]  # near copies of one text
    texts += [(menu, "other"), (prose(rng, 25), None)] + odd_texts
    docs = make_docs(texts)
    got = {r.doc_id: r for r in quality_rules(docs).collect()}
    assert len(got) == len(texts)
    assert all(got[i].kept and not got[i].dropped_lines for i in range(60))
    assert all(got[i].kept and got[i].dropped_lines == [line_hash(menu.encode())] for i in range(60, 75))
    assert all(not got[i].kept and not got[i].base_failed and got[i].words_left == 5 for i in range(75, 90))
    assert all(got[i].kept for i in range(90, 132))
    for i, text in enumerate(odd_texts, 132):
        n, chars, symbols, dup, repeated = direct_counts(text or "")
        assert (got[i].n_words, got[i].n_symbols, got[i].n_dup_lines) == (n, symbols, dup)
        assert got[i].base_failed == (n < 20 or 100 * repeated > 30 * n)
    cleaned = quality_rules(docs).select("doc_id", "dropped_lines").join(docs, "doc_id")
    texts_left = {r.doc_id: r.t for r in cleaned.select("doc_id", without_lines(
        cleaned["text"], cleaned["dropped_lines"]).alias("t")).collect()}
    assert texts_left[61] == texts[61][0].split("\n")[1] and texts_left[5] == texts[5][0] and texts_left[132] is None
    assert quality_rules(docs.where("false")).count() == 0


def test_menus_of_several_lines(make_docs):
    rng = random.Random(9)
    menu = [prose(rng, 12) for _ in range(20)]
    original = [prose(rng, 12) for _ in range(6)]
    texts = [prose(rng, 60) for _ in range(400)]
    texts += ["\n".join([*menu, prose(rng, 8)]) for _ in range(100)]  # few own words below a long menu
    for _ in range(300):  # near copies of one text, each with another word changed
        lines = [line.split() for line in original]
        rng.choice(lines)[rng.randrange(12)] = prose(rng, 1)
        texts.append("\n".join(map(" ".join, lines)))
    got = {r.doc_id: r for r in quality_rules(make_docs(texts)).collect()}
    assert all(got[i].kept and not got[i].dropped_lines for i in [*range(400), *range(500, 800)])
    assert all(set(got[i].dropped_lines) == {line_hash(line.encode()) for line in menu} for i in range(400, 500))
    assert all(got[i].words_left == 8 and not got[i].kept for i in range(400, 500))


@pytest.mark.parametrize("count", [2000, 12_000])
def test_a_lines_share_of_documents_is_counted_rightly_at_any_size(make_docs, count):
    """Made-up documents from few common words; all documents differ, so each line's share can be counted directly."""
    rng = random.Random(count)
    words = [prose(rng, 1) for _ in range(800)]
    common = [1 / (i + 3) for i in range(800)]
    stays, goes = "this line is in four of a hundred documents", "this one is in six of a hundred"
    texts = []
    for i in range(count):
        lines = [" ".join(rng.choices(words, common, k=40)) for _ in range(5)]
        texts.append("\n".join(lines + [stays] * (i % 25 == 0) + [goes] * (i % 50 in (1, 2, 3))))
    assert len(set(texts)) == count
    got = quality_rules(make_docs(texts)).where("size(dropped_lines) > 0").collect()
    assert {r.doc_id for r in got} == {i for i in range(count) if i % 50 in (1, 2, 3)}
    assert all(r.dropped_lines == [line_hash(goes.encode())] for r in got)


def test_lines_of_html():
    page = """<!DOCTYPE html><title>T &amp; t</title><style>p{x:1}</style><script>var a="</p>";</script>
    <p class="a">One <b>bold</b>\n word<br>two</p><!-- no --><ul><li>x<li> 1 &lt; 2 </ul><script>open"""
    assert html_lines(page) == ["T & t", "One bold word", "two", "x", "1 < 2"]


def test_a_long_broken_page_takes_no_longer():
    assert html_lines("<p>x</p>" + "<a" * 500_000) == ["x", "<a" * 500_000]
    assert html_lines("<a" * 500_000 + ">x") == ["x"]


def test_site_lines(spark):
    rows = [(i, f"https://A.example.org:80/{i}", f"<p>Menu</p><p>text {i}</p>") for i in range(8)]
    rows += [(i, "https://b.example.org/", f"<p>Menu</p><p>text {i}</p>") for i in range(8, 11)]
    rows += [(11, None, None), (12, "nothing", "<p>x"), (None, "https://a.example.org/", "<p>Menu"),
             (13, "https://c.example.org/", "<p>Menu<p>alone"), (12, "nothing", "<p>x")]
    got = drop_site_lines(spark.createDataFrame(rows, "page_id long, url string, html string")
                          .selectExpr("*", "1 as row", "2 as host"), max_ratio=0.5).collect()
    assert len(got) == len(rows)
    by_id = {r.page_id: r for r in got}
    assert all((by_id[i].text, by_id[i].n_dropped, by_id[i].host) == (f"text {i}", 1, "a.example.org") for i in range(8))
    assert all(by_id[i].text == f"text {i}" for i in range(8, 11))  # a small site has a menu too
    assert (by_id[11].text, by_id[11].n_lines, by_id[None].text) == ("", 0, "")
    assert (by_id[12].n_lines, by_id[12].text) == (1, "")  # two of three pages without a host
    assert by_id[13].text == "Menu\nalone"


def test_lines_of_an_error_page_at_many_addresses(spark):
    rows = [(i, f"https://a.example.org/{i}", "<p>Not found<p>Try again" if i < 12 else f"<p>text {i}") for i in range(30)]
    got = drop_site_lines(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: "" if i < 12 else f"text {i}" for i in range(30)}


def test_license_notices_with_any_one_word_changed(make_docs, odd_texts):
    """Each standard notice as it is, and with each word changed that doesn't tell the license."""
    rng = random.Random(8)
    texts, want = [], []
    for name, notice in NOTICES:
        words, inside = notice.split(), False
        variants = [words]
        for i, word in enumerate(words):
            inside = inside or "[" in word
            if not inside and len(re.findall(r"[0-9A-Za-z]+", notice)) >= 5:
                variants.append([*words[:i], "other", *words[i + 1:]])
            inside = inside and "]" not in word
        for changed in variants:
            texts.append(f"{prose(rng, 9)}\n{' '.join(changed).replace('[', '').replace(']', '')}\n{prose(rng, 30)}")
            want.append(name)
    docs = make_docs(texts + odd_texts)
    got = scan_licenses(docs).collect()
    assert sorted((r.doc_id, r.license) for r in got) == list(enumerate(want))
    for r in got:
        found = texts[r.doc_id].encode()[r.start_byte:r.end_byte].decode()
        assert r.coverage >= 0.8 and 9 <= r.start_word <= 10 and len(re.findall(r"[0-9A-Za-z]+", found)) == r.end_word - r.start_word
    assert scan_licenses(docs.where("false")).count() == 0


def test_whole_licenses_and_relatives(make_docs):
    rng = random.Random(3)
    texts, want = ["Released under an MIT License", "Some pages are CC BY 4.0, licensed under CC BY 4.0."], ["MIT", "CC-BY-4.0"]
    for name in WHOLE_TEXTS:
        words = (files("caseframe.llm") / "license_texts" / f"{name}.txt").read_text("utf-8").split()
        for at in range(60, len(words), 50):
            words[at] = prose(rng, rng.randrange(3))  # a word is missing, changed or split in two
        texts.append(f"{prose(rng, 50)}\n{' '.join(words)}\n{prose(rng, 50)}")
        want.append(name)
    got = scan_licenses(make_docs(texts)).collect()
    assert sorted((r.doc_id, r.license) for r in got) == list(enumerate(want))
    assert all(r.coverage > 0.95 and r.start_word == 50 for r in got if r.doc_id > 1)


@pytest.mark.parametrize("seed", range(20))
def test_alignment_equals_a_direct_one(seed):
    rng = random.Random(seed)
    one, other = ([rng.randrange(1, 5) for _ in range(rng.randrange(1, 12))] for _ in range(2))
    table = [[0] * (len(other) + 1) for _ in range(len(one) + 1)]
    for i, a in enumerate(one):
        for j, b in enumerate(other):
            table[i + 1][j + 1] = max(table[i][j] + (a == b), table[i][j + 1], table[i + 1][j])
    matched, start, end = align(np.array(one, np.uint64), np.array(other, np.uint64), 0, 12)
    assert matched == table[-1][-1]
    if matched:
        assert other[start] in one and other[end - 1] in one and end - start >= matched


def test_toxicity_on_held_out_documents(spark, make_docs):
    rng = random.Random(6)
    common = [prose(rng, 1) for _ in range(300)]
    rude = ["blargh", "zonk", "fuzzle", "grumph"]  # made-up insults
    texts, labels = [], []
    for i in range(900):
        toxic, junk = i % 5 == 0, i % 5 == 1
        words = rng.choices(common, k=rng.randrange(20, 200)) + rng.choices(rude, k=3) * toxic + ["@@@", "$$$"] * junk
        rng.shuffle(words)
        texts.append(" ".join(words))
        labels.append((i, int(not junk), int(toxic)))
    known = spark.createDataFrame(labels[:600] + [(9999, None, 1)], "doc_id long, quality int, toxic int")
    docs = make_docs(texts + [None, ""])
    got = {r.doc_id: r for r in toxic_documents(docs, known).collect()}
    assert len(got) == len(texts) + 2 and not got[900].flagged
    right = sum(got[i].flagged == bool(labels[i][2]) for i in range(600, 900))
    assert right >= 0.98 * 300
    assert not any(r.flagged for r in toxic_documents(docs, known.where("false")).collect())
