"""Benchmark passages, personal data, toxicity and page text."""

import hashlib
import time
from collections import defaultdict

import numpy as np

from fundlens.llm.decontamination import contamination_table, drop_contaminated
from fundlens.llm.fm_index import FMIndex
from fundlens.llm.html_text import extract_pages, main_text
from fundlens.llm.personal_data import candidates, known_formats, personal_data_table, trusted_patterns
from fundlens.llm.toxicity import (MARKS, PIECE, Weights, drop_toxic, fitted_marks, lexicon_of, log_odds, read,
                                    toxicity_table)
from tests.llm.rows import documents, lower_ascii, same_rows, sample_rows, with_clashing_columns, words_of

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def test_fm_index_finds_every_occurrence():
    text = np.random.default_rng(0).integers(1, 4, 500)
    phrases = np.array([[1, 2, 3], [3, 3, 0], [2, 0, 0], [9, 1, 0]])
    lengths = np.array([3, 2, 1, 2])
    found = set(zip(*(x.tolist() for x in FMIndex(text, 9).search(phrases, lengths)), strict=True))
    assert found == {(p, i) for p, n in enumerate(lengths) for i in range(len(text) - n + 1)
                     if (text[i:i + n] == phrases[p, :n]).all()}


def benchmark(spark):
    texts = [r[1] for r in sample_rows() if r[0] in (5, 12, 30)]
    items = [("b", " ".join(words_of(texts[0])[:14])), ("a", " ".join(words_of(texts[1])[3:20])),
             ("a", "X!"), (None, " ".join(words_of(texts[2])[:10])), ("c", None), ("d", "")]
    return items, spark.createDataFrame(items, "item_id string, text string")


def contaminated(items):
    windows = defaultdict(set)
    for item, text in items:
        words = words_of(lower_ascii(text), WORD)
        for s in range(max(bool(words), len(words) - 9)):
            windows[tuple(words[s:s + 10])].add(item)
    for i, text, *_ in sample_rows():
        words, hit, found = words_of(lower_ascii(text), WORD), set(), set()
        for window, ids in windows.items():
            for s in range(len(words) - len(window) + 1):
                if tuple(words[s:s + len(window)]) == window:
                    hit.update(range(s, s + len(window)))
                    found |= ids
        names = sorted(found - {None})
        yield (i, len(words), len(hit), len(names), hashlib.sha256(",".join(names).encode()).hexdigest(),
               bool(hit))


def test_contamination(spark, monkeypatch):
    items, table = benchmark(spark)
    expected = [*contaminated(items)]
    assert 0 < sum(x[5] for x in expected) < len(expected)
    same_rows(contamination_table(documents(spark), table).collect(), expected)
    # The same when the benchmark is searched for in several blocks.
    monkeypatch.setattr("fundlens.llm.decontamination.BLOCK_BYTES", 60)
    same_rows(contamination_table(documents(spark), table).collect(), expected)
    docs = with_clashing_columns(documents(spark))
    kept = drop_contaminated(docs, table)
    assert kept.columns == docs.columns
    assert kept.count() == sum(not x[5] for x in expected)


def test_personal_data_formats():
    # Invented addresses and numbers.
    text = "ann.b@mail.example.com 10.0.0.256 or 10.0.0.25 and 4111 1111 1111 1111 +1 (555) 010-9999 a@b"
    assert [(k, text[a:b]) for a, k, b in known_formats(text)] == [
        ("email", "ann.b@mail.example.com"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-9999")]


def test_contexts_reveal_unknown_identifiers(spark):
    # Invented numbers; the last one lacks the usual format.
    rows = [(i, f"please call phone number: +1 555 010 99{i:02}", None, None, None) for i in range(20)]
    rows += [(50, "please call phone number: 5550109977 today", None, None, None),
             (51, "order total is 5550109978 today", None, None, None), (52, None, None, None, None)]
    got = {r["doc_id"]: r for r in personal_data_table(documents(spark, rows)).collect()}
    assert got[50]["spans"] == "phone:26:36" and got[50]["n_phone"] == 0
    assert got[51]["spans"] == "" and got[52]["spans"] == ""
    assert trusted_patterns(spark.createDataFrame([], "pattern string, value string, kind string")
                            ).count() == 0


def test_toxicity_on_held_out_documents(spark):
    # Invented sentences with invented insults.
    rng = np.random.default_rng(5)
    plain, rude = [f"w{chr(97 + i)}rd" for i in range(20)], ["zorgheadly", "zorgheadish", "blatherwit"]
    rows, labels = [], []
    for i in range(400):
        toxic = i % 4 == 0
        words = [*rng.choice(plain, 30), *(rng.choice(rude, 2) if toxic else [])]
        rng.shuffle(words)
        rows.append((i, " ".join(words), None, None, None))
        labels.append((i, int(toxic)))
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    docs = documents(spark, [*rows, (999, None, None, None, None), (998, "", None, None, None)])
    got = {r["doc_id"]: r for r in toxicity_table(docs, labels).collect()}
    held = [i for i in range(400) if got[i]["held_out"]]
    assert np.mean([got[i]["predicted"] == (i % 4 == 0) for i in held]) > 0.95
    assert got[999]["predicted"] == got[998]["predicted"] == 0
    kept = drop_toxic(with_clashing_columns(docs), labels)
    assert abs(kept.count() - 302) < 8
    assert toxicity_table(docs, labels.limit(0)).filter("predicted = 1").count() == 0


# Made-up weights of terms.
RUDE = Weights({"ass ": (1.0, 0.0), "idio": (2.0, 0.5), "idea ": (0.1, 0.0)}, MARKS, 0.0)


def marks_in(text):
    return {tuple(sorted(marks)) for marks in read(text, lexicon_of(RUDE))[1]}


def test_clauses_mark_insults():
    # Made-up sentences.
    assert marks_in("An idiot") == {()}
    assert marks_in("You are, by all I know and have ever heard of it, an idiot") == {("aimed",)}
    assert marks_in("Idiot that you are") == {(), ("aimed",)}
    assert marks_in("You are not an idiot") == {("aimed", "denied")}
    assert marks_in("She said: what an idiot!") == {("aimed", "reported")}
    assert marks_in("I will kill you") == {("threat",)}
    assert marks_in("I would never hurt you") == {("denied", "threat")}
    assert marks_in("Not now. You? Idiot; kill; you") == {()}
    assert marks_in("You have no idea, class") == marks_in("") == set()


def test_clauses_weigh_insults():
    odds = [log_odds(x, lexicon_of(RUDE), RUDE) for x in ("you are an idiot", "an idiot", "not an idiot")]
    assert odds == [2.5, 2.0, 1.0]
    assert log_odds("not now. idiot", lexicon_of(RUDE), RUDE) == 2.0


def test_clauses_go_on_over_pieces_of_long_texts():
    filler = "word " * (PIECE // 4)
    assert marks_in(f"you {filler} idiot") == {("aimed",)}
    assert marks_in(f"you {filler}. idiot") == {()}


def test_labels_teach_what_marks_weigh():
    # Made-up documents: denied insults are as toxic as others, aimed ones are not.
    rows = [(1, 1.0, [["denied"]]), (1, 1.0, [[]])] * 200 + [(0, 1.0, [["aimed"]]), (0, -4.0, [])] * 200
    learned = fitted_marks(rows)
    assert learned["denied"] > 0 > learned["aimed"]
    assert learned["threat"] == MARKS["threat"] and learned["reported"] == MARKS["reported"]
    assert fitted_marks([(0, 1.0, [])]) == MARKS


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var x="</p>";</script></head><body>
<header><a href="/">Home</a></header><nav><ul><li><a>One</a></li><li><a>Two</a></li></ul></nav>
<div class="ad">Buy now, this advert is a rather long sentence that looks like prose.</div>
<article><h1>Title &amp; more</h1><p><b>First   long paragraph with enough words to count<br>as text.
<p>Ok.</p><div class="comments"><p>A reader's comment that is long enough to look like text.</p></div>
<p>Second long paragraph, also with enough words to count as text.</p></article>
<aside>Related stories and other things to read next on this site.</aside>
<footer>&copy; Somebody</footer></body></html>"""


def test_article_text(spark):
    expected = ("Title & more\nFirst long paragraph with enough words to count as text.\nOk.\n"
                "Second long paragraph, also with enough words to count as text.")
    assert main_text(PAGE) == expected
    pages = [(1, "u", PAGE), (2, None, None), (3, "v", ""), (4, "w", "<p>cut off <b"), (1, "u", PAGE)]
    got = extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    same_rows(got, [(1, "u", expected, len(expected)), (2, None, "", 0), (3, "v", "", 0),
                    (4, "w", "cut off", 7), (1, "u", expected, len(expected))])


def test_pages_without_a_marked_article_keep_all_of_it():
    long = "A long paragraph with many words in a row. " * 30
    menu = "<nav><a href=x>Home</a><a href=y>News</a></nav>"
    beside = f"<body>{menu}<h1>The title of it</h1><p>A lead, said first.</p><div><p>{long}</p><p>{long}</p></div>"
    assert main_text(beside).split("\n") == ["The title of it", "A lead, said first.", long.strip(), long.strip()]
    one = f"<body>{menu}<div><p>Short start.</p><p>{long}</p><p>Next.</p><p>Then.</p><p>Short end.</p></div>"
    assert main_text(one).split("\n") == ["Short start.", long.strip(), "Next.", "Then.", "Short end."]


def test_pages_whose_layout_is_named_after_a_sidebar_keep_their_article():
    text = "A paragraph of the article with many words in a row. " * 5
    extra = '<div class="site-footer">All rights</div><div id="comments"><article><p>I agree!</p></article></div>'
    for start, end in (('<div class="content with-sidebar">', "</div>"), ('<div class="sidebar">', "</div>"),
                       ('<article class="post comments-open">', "</article>"),
                       ('<div class="widget"><article>', "</article></div>")):
        page = f"<body>{start}<p>{text}</p><p>{text}</p>{end}{extra}"
        if "article" not in start:
            page = page.replace("<article><p>I", "<p>I").replace("!</p></article>", "!</p>")
        assert main_text(page).split("\n") == [text.strip()] * 2


def test_numbers_written_in_groups_are_candidates_as_a_whole():
    # All numbers are made up for this test.
    for number in ("030 123 4567", "(017) 555-7713", "0049 (0) 30 / 123 45 67", "030.123 4567"):
        text = f"Please call me {number}, or write to a@b.org 12 34"
        found = [x for x in candidates(text, known_formats(text)) if x[2] is None]
        assert found == [("call me", number, None, 15, 15 + len(number))]
    text = "Please call me 7536784127813051 4845168114407320"
    assert [x[1] for x in candidates(text, [])] == ["7536784127813051"]


def test_every_clause_with_a_term_is_judged():
    # Made-up sentences.
    words = lexicon_of(RUDE)
    assert log_odds("A class, a class, a class. You ass!", words, RUDE) == 1.5
    assert log_odds("An idiot. An idiot. An idiot. An idiot. You idiot!", words, RUDE) == 3.0


def test_a_lone_less_than_sign_is_text():
    assert main_text("<p>We like it <3 very much") == "We like it <3 very much"
    assert main_text("<p>If a < b, go on") == "If a < b, go on"
    assert main_text("<p>cut off <b") == "cut off"


def test_time_grows_with_the_page_however_deep_it_is_nested():
    started = time.perf_counter()
    text = main_text("<div>some words of an article " * 20_000)
    assert text.count("\n") == 19_999
    # Minutes, if every line looked at all elements around it.
    assert time.perf_counter() - started < 20


def test_empty_tables(spark):
    nothing = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id string, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert extract_pages(pages).count() == 0
    assert personal_data_table(nothing).count() == 0
    assert contamination_table(nothing, items).count() == 0
    assert toxicity_table(nothing, labels).count() == 0
    assert not any(r["contaminated"] for r in contamination_table(documents(spark), items).collect())
    # Without labels nothing is known to be toxic, but every document has a score.
    scores = toxicity_table(documents(spark), labels).collect()
    assert len(scores) == documents(spark).count() and all(0 <= r["score"] <= 1 for r in scores)
