"""Source divergence, whitening and quality against plain Python versions."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from fundlens.llm import byte_words, source_divergence
from fundlens.llm.quality import keep_good, quality_table
from fundlens.llm.source_divergence import divergence_table
from fundlens.llm.whitening import whitened_vectors, whitening_table
from tests.llm.rows import documents, lower_ascii, same_rows, sample_rows, with_clashing_columns, words_of

TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"


def plain_divergence(rows):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        lang, words = lang or "", words_of(lower_ascii(text), TERM)
        counts[lang, source or ""].update(words)
        docs[lang].update(set(words))
    for lang in {x for x, _ in counts}:
        kept = [t for t, n in docs[lang].items() if n >= 3]
        groups = {s: counts[g, s] for g, s in counts if g == lang}
        whole = sum(groups.values(), Counter())

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10 ** 9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        share = {s: shares(count) for s, count in groups.items()}
        usual = shares(whole)
        for s, p in share.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o.encode(), o)
                     for o, q in share.items() if o != s]
            terms = [(-((p[t] - usual[t]) ** 2 // usual[t]), t.encode(), t) for t in kept
                     if groups[s][t] and p[t] > usual[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:200])):
                yield from ((lang, s, part, item, -value, i + 1) for i, (value, _, item) in enumerate(found))


def test_divergence(spark, monkeypatch):
    rng = random.Random(2)
    rows = [(i, text, rng.choice(["en", "de", None]), source, n) for i, text, _, source, n in sample_rows(150)]
    rows += [(990, "only here", "xx", "alone", 1), (991, None, "xx", None, 1), (992, "ONE two-Two É", "en", "s1", 1)]
    expected = [*plain_divergence(rows)]
    assert {x[2] for x in expected} == {"pair", "term"} and len(expected) > 500
    docs = with_clashing_columns(documents(spark, rows))
    same_rows(divergence_table(docs).collect(), expected)
    # The same when everything is added up in small portions.
    monkeypatch.setattr(source_divergence, "PAIRS", 7)
    monkeypatch.setattr(source_divergence, "HELD", 50)
    same_rows(divergence_table(docs).collect(), expected)
    assert divergence_table(docs.limit(0)).count() == 0


def test_words_of_long_texts_are_counted_in_pieces(monkeypatch):
    monkeypatch.setattr(byte_words, "PIECE", 10)
    text = b"one two three three  fourteen-letters one " * 20
    assert byte_words.counted_words(text) == Counter(text.split())


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, x string, part string").repartition(3)


def test_whitening(spark):
    rng = np.random.default_rng(4)
    values = (rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) / 9).astype(np.float32).tolist()
    rows = [(i, v, "x", "y") for i, v in enumerate(values)] + [(i, values[7], "x", "y") for i in range(300, 400)]
    odd = [(900, None, "x", "y"), (901, [None, *values[0][1:]], "x", "y"), (902, [float("nan")] * 12, "x", "y"),
           (903, [float("inf")] * 12, "x", "y"), (904, [], "x", "y"), (None, values[3], None, None)]
    usable = [r for r in [*rows, odd[-1]]]
    x = np.floor(np.array([r[1] for r in usable], float) * 1024).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    variances, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    white = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :8] / np.sqrt(variances[::-1][:8])
    got = whitening_table(vectors(spark, [*rows, *odd])).collect()
    assert len(got) == 8 * n
    place = {r[0]: i for i, r in enumerate(usable)}
    signs = {}
    for r in got:
        i, k = place[r["vec_id"]], r["component"] - 1
        assert r["n"] == n and r["deviation"] == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums, strict=True))
        signs.setdefault(k, np.sign(r["whitened"] * white[i, k]))
        assert r["whitened"] == pytest.approx(signs[k] * white[i, k], abs=1e-7)
        assert r["explained"] == pytest.approx(variances[::-1][k] / variances.sum(), rel=1e-9)
        assert r["identity_error"] < 1e-9


def test_whitening_of_odd_tables(spark):
    assert whitening_table(vectors(spark, [(1, None, "", "")])).count() == 0
    same = whitened_vectors(vectors(spark, [(1, [0.5, 1.0], "", ""), (2, [0.5, 1.0], "", "")])).collect()
    assert [(r["deviation"], r["whitened"]) for r in same] == [(0, [None, None])] * 2
    line = [(i, [0.1 * i, 0.2 * i], "", "") for i in (0, 10, 20, 20, 20)]
    once = whitened_vectors(vectors(spark, line), copies_count=False).collect()
    assert once[0]["n"] == 3 and len(once) == 5 and all(r["whitened"][1] is None for r in once)
    with pytest.raises(ValueError, match="length"):
        whitened_vectors(vectors(spark, [(1, [0.5, 1.0], "", ""), (2, [0.5], "", "")]))


def test_quality_on_held_out_documents(spark):
    # Made-up prose, and junk that shouts, repeats itself or is full of marks.
    rng = random.Random(6)
    lexicon = ["".join(rng.choices("abcdeéßñ", k=rng.randint(2, 9))) for _ in range(300)]
    rows, labels = [], []
    for i in range(500):
        words = rng.choices(lexicon, k=rng.randint(20, 200))
        text = ". ".join(" ".join(words[j:j + 9]) for j in range(0, len(words), 9))
        if i % 5 == 0:
            text = rng.choice([text.upper() + "!!", (words[0] + " ") * 90, " ### ".join(words)])
        rows.append((i, text, None, None, None))
        labels.append((i, int(i % 5 > 0)))
    labels = spark.createDataFrame([*labels, (None, 1), (3, None), (4, 1)], "doc_id long, quality int")
    docs = documents(spark, [*rows, (998, "", None, None, None), (999, None, None, None, None), rows[2]])
    got = quality_table(docs, labels).collect()
    assert len(got) == 503 and all(0 <= r["score"] <= 1 for r in got)
    held = [r for r in got if r["held_out"] and r["doc_id"] < 500]
    assert len(held) > 80
    assert np.mean([r["predicted"] == (r["doc_id"] % 5 > 0) for r in held]) > 0.95
    # Labels of held-out documents change nothing.
    spoilt = labels.join(quality_table(docs, labels).filter("held_out").select("doc_id"), "doc_id", "left_anti")
    same_rows([(r["doc_id"], round(r["score"], 6)) for r in quality_table(docs, spoilt).collect()],
              [(r["doc_id"], round(r["score"], 6)) for r in got])
    kept = keep_good(with_clashing_columns(docs), labels)
    assert kept.columns == with_clashing_columns(docs).columns and abs(kept.count() - 402) < 9
    assert {r["score"] for r in quality_table(docs, labels.limit(0)).collect()} == {0.5}
    assert quality_table(docs.limit(0), labels).count() == 0
