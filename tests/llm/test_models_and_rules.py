"""Classifiers on held-out texts; neighbours, quality, privacy and pages
against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from crease.llm import language, neighbours, pages, privacy, quality, toxicity
from tests.llm.conftest import prose


def test_languages_are_told_apart_on_unseen_texts(spark, data_dir, docs, no_docs):
    stored = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = language.train_language_model(stored.where("doc_id % 5 != 0"), rows_per_language=200)
    got = language.identify_language(stored.where("doc_id % 5 = 0"), model).join(stored.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in got]) > 0.97
    odd = {r.doc_id: r for r in language.identify_language(docs, model).collect()}
    assert all(odd[i].lang_pred == "und" and odd[i].score == 0 for i in (300, 301, 302, 305, 310))
    assert all(0 <= r.score <= 1 for r in odd.values()) and len(odd) == docs.count()
    assert language.identify_language(no_docs, model).collect() == []


def test_tags_and_private_characters_are_no_letters(spark):
    model = language.train_language_model(spark.createDataFrame([(1, "some text", "en")], "doc_id long, text string, lang string"))
    flag = "\U0001f3f4\U000e0067\U000e0062\U000e0065\U000e006e\U000e0067\U000e007f"
    assert model.predict([flag, "\U000f0000", "\U00020000"])[0] == ["und", "und", "en"]


def test_classifiers_that_learnt_from_nothing(docs, no_docs):
    unknown = language.identify_language(docs, language.train_language_model(no_docs)).collect()
    assert {(r.lang_pred, r.score) for r in unknown} == {("und", 0.0)} and len(unknown) == docs.count()
    model = toxicity.train_toxicity_model(no_docs, no_docs.selectExpr("doc_id", "1 as toxic"))
    scores = {r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(scores) == 1 and 0 < scores.pop() < 0.5


def test_toxic_words_are_found_in_unseen_texts(spark, docs, no_docs):
    def text(k):
        words = prose(k, 150).split()
        if k % 3 == 0:  # made-up insults
            words[10::40] = ["grumblefink"] * len(words[10::40])
        return " ".join(words)

    made = spark.createDataFrame([(k, text(k), int(k % 3 == 0)) for k in range(600)], "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity_model(made.where("doc_id < 450"), made.select("doc_id", "toxic"))
    got = toxicity.score_toxicity(made.where("doc_id >= 450"), model).collect()
    assert np.mean([(r.score >= 0.7) == bool(r.toxic) for r in got]) > 0.97
    odd = toxicity.score_toxicity(docs, model).collect()
    assert len(odd) == docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert toxicity.score_toxicity(no_docs, model).collect() == []


def test_an_insult_of_few_toxic_texts_is_learnt():
    def text(k, insult):
        words = prose(k, 80).split()
        words[5::40] = [insult] * len(words[5::40])
        return " ".join(words)

    # Made-up insults; 3 % of the toxic texts hold the second one.
    toxic = [text(k, "wozzlequib" if k < 12 else "grumblefink") for k in range(400)]
    model = toxicity.fit_toxicity(toxic + [prose(k, 80) for k in range(400, 1600)], np.repeat([1, 0], [400, 1200]), 0.25)
    assert np.mean(model.score([text(k, "wozzlequib") for k in range(2000, 2050)]) >= 0.7) > 0.9
    assert np.mean(model.score([prose(k, 80) for k in range(2000, 2200)]) >= 0.7) < 0.02


def test_neighbours_equal_all_pairs(spark):
    r = np.random.default_rng(3)
    vectors = {int(i): r.normal(size=8).astype(np.float32).tolist() for i in range(300)}
    vectors |= {i: vectors[10] for i in range(300, 330)}
    odd = {400: None, 410: [0.0] * 8, 420: [float("nan")] + [1.0] * 7, 430: [None] + [1.0] * 7, 440: [float("inf")] + [1.0] * 7}
    df = spark.createDataFrame([(i, v, "x") for i, v in (vectors | odd).items()], "vec_id long, embedding array<float>, score string")
    got = {(x.query_id, x["rank"]): (x.vec_id, x.score) for x in neighbours.nearest_neighbours(df, F.col("vec_id") % 10 == 0, block_rows=20).collect()}
    ids = np.array(list(vectors))
    unit = np.array(list(vectors.values()), np.float64)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    queries = [k for k, i in enumerate(ids) if i % 10 == 0]
    assert len(got) == 5 * len(queries)
    for q in queries:
        near = np.round(unit @ unit[q], 12)
        best = [k for k in np.lexsort((ids, -near)) if k != q][:5]
        assert [got[ids[q], n + 1][0] for n in range(5)] == ids[best].tolist()
        assert np.allclose([got[ids[q], n + 1][1] for n in range(5)], near[best])
    assert neighbours.nearest_neighbours(df.limit(0), F.lit(True)).collect() == []
    assert [x.vec_id for x in neighbours.nearest_neighbours(df.where("vec_id in (1, 2)"), F.col("vec_id") == 1).collect()] == [2]


def test_text_counts_equal_plain_python(docs, texts, no_docs):
    got = {r.doc_id: r for r in quality.quality_verdicts(docs).collect()}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often, again = Counter(windows), set()
        for k, window in enumerate(windows):
            again |= {*range(k, k + 5)} if often[window] > 1 else set()
        lines = Counter(x for x in (text or "").split("\n") if x.strip(" \t\v\f\r"))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")))
        assert (r.n_dup_lines, r.n_repeat_words) == (sum(lines.values()) - len(lines), len(again))
        assert r.base_failed == (len(words) < 10 or 100 * len(again) > 20 * len(words)) and not (r.base_failed and r.kept)
    assert quality.quality_verdicts(no_docs).collect() == []


def test_outliers_among_peers_are_rejected(spark):
    rows = [(k, prose(k, 200), "en", "s") for k in range(80)] + [(99, re.sub(r"(\w) ", r"\1### ", prose(99, 200)), "en", "s")]
    kept = {r.doc_id: r.kept for r in quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert not kept.pop(99) and all(kept.values())


# Made-up addresses and numbers.
PRIVATE = ["a.b@x.example.org", "a@b", "a@b@c.de+f@g.hi", "1.2.3.4.5.6.7.8", "300.1.1.1", "001.2.3.255", "4111 1111 1111 1111", "4111-1111-1111-1112", "1" * 40, "+1 (555) 010-0199", "+12", "+1 2 3 4 5 6 7 8 9 0 1 ", "é日", " ", "word", "\n"]


def _spans(text):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    out = []
    for rank, (kind, pattern) in enumerate(patterns.items()):
        for m in re.finditer(pattern, text or ""):
            digits = [int(c) for c in m[0] if c.isdigit()]
            checksum = sum(sum(divmod(2 * d, 10)) if k % 2 else d for k, d in enumerate(reversed(digits)))
            if {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")), "card": 14 <= len(digits) <= 19 and checksum % 10 == 0, "phone": 10 <= len(digits) <= 15}[kind]:
                out.append((m.start(), rank, kind, m.end()))
    return sorted(out)


def test_personal_data_equals_plain_search(spark, docs, no_docs):
    r = random.Random(6)
    texts = {k: "".join(r.choice(PRIVATE) + r.choice(["", " ", ", "]) for _ in range(r.randint(0, 8))) for k in range(600)} | {900: "1.2.3.4 " * 3000, 901: None}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = privacy.find_personal_data(df, min_documents=10_000)
    got = {r.doc: [(s.start, _rank(s.kind), s.kind, s.end) for s in r.spans] for r in found.collect()}
    assert got == {i: s for i, t in texts.items() if (s := _spans(t))}
    assert privacy.find_personal_data(docs).collect() == [] and privacy.remove_personal_data(no_docs).collect() == []


def _rank(kind):
    return privacy.KINDS.index(kind)


def test_words_that_give_an_address_away_are_removed(spark):
    rows = [(k, f"{prose(k, 20)} ask Quillon the clerk at q@x.example.org now", 1) for k in range(6)]
    rows += [(k, f"{prose(k, 30)} ask the clerk now at noon", 1) for k in range(6, 60)]
    cleaned = {r.doc_id: r.text for r in privacy.remove_personal_data(spark.createDataFrame(rows, "doc_id long, text string, doc int")).collect()}
    for k, text, _ in rows:
        assert cleaned[k] == text.replace("Quillon", "<TERM>").replace("q@x.example.org", "<EMAIL>")


def test_words_that_give_an_address_away_are_removed_from_the_whole_text(spark):
    rows = [(k, f"Quillon wrote. {prose(k, 60)}. Ask quillon@x.example.org now. {prose(k + 100, 60)}. Thanks, QUILLON") for k in range(6)]
    rows += [(k, f"{prose(k + 200, 130)} ask now, wrote thanks") for k in range(6, 90)]
    cleaned = {r.doc_id: r.text for r in privacy.remove_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k, text in rows:
        if k < 6:
            assert cleaned[k].startswith("<TERM> wrote. ") and cleaned[k].endswith(" Thanks, <TERM>") and " Ask <EMAIL> now. " in cleaned[k]
        else:
            assert cleaned[k] == text


def test_many_spans_of_one_long_text_are_replaced(spark):
    r = random.Random(8)
    gap = lambda: "é𝒳 \n"[: r.randint(1, 4)] + "x" * r.choice([0, 1, 2047, 5000] if r.random() < 0.01 else [0, 3])
    parts = [gap() for _ in range(20_000)]
    text = " 10.0.0.1 ".join(parts)
    cleaned = privacy.remove_personal_data(spark.createDataFrame([(1, text), (2, "10.0.0.1"), (3, None)], "doc_id long, text string"))
    assert {x.doc_id: x.text for x in cleaned.collect()} == {1: " <IP> ".join(parts), 2: "<IP>", 3: None}


_TEXT = "<p>" + "words of the story " * 20 + "</p>"
_STORY = ("words of the story " * 20).strip()


@pytest.mark.parametrize(
    "page, paragraphs",
    [
        (f"<article>{_TEXT * 2}</article><article>{_TEXT * 2}</article>", 4),
        (f"<article>{_TEXT * 4}</article><article><a href=x>Another story</a></article>", 4),
        (f"{_TEXT * 3}<!-- never closed {_TEXT}", 3),
        (f"{_TEXT * 3}<a href='never closed", 3),
        (f"{_TEXT * 2}<a href='never closed>{_TEXT}", 3),
        (f"<![ x]><![if !IE]>{_TEXT * 2}<![endif]-->", 2),
        (f"{_TEXT * 2}<script>if (a <b", 2),
        (f"{_TEXT * 2}<section id=replies><p>Nice one</p></section>", 2),
        (f"{_TEXT * 2}<ins class='adsbygoogle'>Buy now</ins>", 2),
    ],
)
def test_broken_markup_and_split_articles(page, paragraphs):
    assert pages.main_text(page).split("\n") == [_STORY] * paragraphs


@pytest.mark.parametrize("start", ["<a ", "<!--", "<![", "<a href='", "<?", "<script><b>", "</a "])
def test_markup_that_never_closes_has_no_text(start):
    assert pages.main_text(start * 100_000) == ""


@pytest.mark.parametrize(
    "page, text",
    [
        (None, ""),
        ("", ""),
        ("<p>", ""),
        ("<nav><a>Home</a></nav>", ""),
        ("<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li>Menu</ul></nav><div class='ad'>Buy now</div><article><h1>A  &amp; B</h1><p>First <b>long paragraph of the text<p>x<br>y</p><div class='comments'><p>Nice!</p></div></article><footer>&copy; me</footer><script>var a = '<p>no</p>';</script>", "A & B\nFirst long paragraph of the text\nx y"),
        ("<div id=menu>Menu</div><div><h2>Head</h2><p>" + "long text " * 20 + "</p><p>" + "more text " * 20 + "</p></div><div class=sidebar>side</div>", "Head\n" + ("long text " * 20).strip() + "\n" + ("more text " * 20).strip()),
    ],
)
def test_main_text(page, text):
    assert pages.main_text(page) == text


@pytest.mark.parametrize("sizes", [(400, 400, 400, 40), (300, 300, 300, 1500, 1500, 300, 300, 300), (30, 2000, 30, 30, 30, 30, 30)])
@pytest.mark.parametrize("page", ["<div>Menu</div><div>{}</div><div>Imprint</div>", "<table><tr><td><a>Menu</a><td>{}</table>", "{}"])
def test_short_paragraphs_are_kept_without_an_article_element(page, sizes):
    parts = ["Head", *("x" * n for n in sizes)]
    got = pages.main_text(page.format("<h1>Head</h1>" + "".join(f"<p>{x}</p>" for x in parts[1:]))).split("\n")
    assert [x for x in got if x != "Menu"] == parts


_LONG = "<h1>Head</h1>" + f"<p>{'x' * 300}</p>" * 3
_SIDE = "<div class=sidebar><p>Side</p></div><div id=comments><article class=comment><p>Nice!</p></article></div>"


@pytest.mark.parametrize(
    "page",
    [
        f"<div class='content has-sidebar'><article>{_LONG}</article>{_SIDE}</div>",
        f"<div class='content sidebar-left'><article>{_LONG}{_SIDE}</article></div>",
        f"<div>Top</div><div class='layout sidebar-left'>{_LONG}{_SIDE}</div>",
        f"<article class='post category-social'>{_LONG}</article>{_SIDE}",
        f"<article class='post social'>{_LONG}</article>{_SIDE}",
        f"<article class='post comments'>{_LONG}</article>",
        f"<main><div class='widget'>{_LONG}</div>{_SIDE}</main>",
        f"<body><form action=x>{_SIDE}<div class='share-page'><div>{_LONG}</div></div></form>",
        f"<form><main>{_LONG}<form>Search</form></main></form>",
        f"<article>{_LONG}</article><div class=comments>{'<p>' + 'long reply ' * 90}</div>",
        f"<div>{_LONG}</div><div class=comments>{'<p>' + 'long reply ' * 90}</div>",
    ],
)
def test_marked_wrappers_keep_their_article(page):
    got = [x for x in pages.main_text(page).split("\n") if x != "Top"]
    assert got == ["Head", *["x" * 300] * 3]


def test_pages_table(spark):
    df = spark.createDataFrame([(1, "u", "<article><p>a</article>", "x"), (2, None, None, "y")], "page_id long, url string, html string, text string")
    assert sorted(map(tuple, pages.extract_main_text(df).collect())) == [(1, "u", "a"), (2, None, "")]
    assert pages.extract_main_text(df.limit(0)).collect() == []
