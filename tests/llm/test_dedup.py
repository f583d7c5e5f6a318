"""Line, passage and near-duplicate removal against plain Python versions."""

import hashlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from fundlens.llm import near_duplicates
from fundlens.llm.components import connected_components
from fundlens.llm.cuckoo import build, contains, remove
from fundlens.llm.key_filter import likely_partners
from fundlens.llm.line_dedup import LineIndex, drop_known_lines, line_table
from fundlens.llm.near_duplicates import drop_near_duplicates, near_duplicate_table
from fundlens.llm.substring_dedup import passage_table
from tests.llm.rows import (NO_ID, SCHEMA, documents, lower_ascii, same_rows, sample_rows,
                            with_clashing_columns, words_of)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_lines(spark):
    rows, holders = sample_rows(), defaultdict(set)

    def key(line):
        return lower_ascii(line.strip(" \t\n\x0b\x0c\r"))

    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(NO_ID if i is None else i)
    expected = []
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines
                if len(key(x)) < 10 or min(holders[key(x)]) == (NO_ID if i is None else i)]
        expected.append((i, len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    assert sum(x[2] for x in expected) > 50
    same_rows(line_table(documents(spark)).collect(), expected)


def test_deleted_documents_no_longer_hold_lines(spark):
    def docs(*rows):
        return spark.createDataFrame([(i, t, None, None, None) for i, t in rows], SCHEMA)

    old = docs((1, "a line that is shared"), (2, "another shared line"))
    new = docs((5, "a line that is shared\nanother shared line\nonly here, nowhere else"))
    index = LineIndex.empty(spark).insert(old)
    assert drop_known_lines(new, index).first()["kept"] == "only here, nowhere else"
    index = index.delete(spark.createDataFrame([(1,)], "id long"))
    assert drop_known_lines(new, index).first()["n_dropped"] == 1


def test_cuckoo_filter():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2 ** 63, 20_000).astype(np.uint64)
    table = build(keys)
    assert contains(table, keys).all()
    assert contains(table, rng.integers(0, 2 ** 63, 20_000).astype(np.uint64)).mean() < 0.001
    fewer = remove(table, keys[:500])
    assert contains(fewer, keys[500:]).all() and contains(fewer, keys[:500]).mean() < 0.01


def test_passages(spark):
    rows, first = sample_rows(), {}
    for i, text, *_ in rows:
        words = words_of(text)
        for s in range(len(words) - 49):
            window = tuple(words[s:s + 50])
            first[window] = min(first.get(window, NO_ID), NO_ID if i is None else i)
    expected = []
    for i, text, *_ in rows:
        words, gone = words_of(text), set()
        for s in range(len(words) - 49):
            if first[tuple(words[s:s + 50])] < (NO_ID if i is None else i):
                gone.update(range(s, s + 50))
        kept = " ".join(w for j, w in enumerate(words) if j not in gone)
        expected.append((i, len(words), len(gone), sha(kept)))
    assert sum(x[2] for x in expected) > 500
    same_rows(passage_table(documents(spark)).collect(), expected)


def groups(rows):
    sets = []
    for i, text, *_ in rows:
        words = words_of(lower_ascii(text))
        sets.append((NO_ID if i is None else i, {tuple(words[j:j + 5]) for j in
                                                 range(max(bool(words), len(words) - 4))}))
    group = {i: i for i, _ in sets}
    for _ in sets:
        for i, a in sets:
            for j, b in sets:
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    return [(None if i == NO_ID else i, len(s), None if group[i] == NO_ID else group[i], group[i] == i)
            for i, s in sets]


def test_near_duplicates(spark):
    expected = groups(sample_rows())
    assert sum(not x[3] for x in expected) > 10
    same_rows(near_duplicate_table(documents(spark)).collect(), expected)


def test_crowded_regions_are_cut_deeper(spark, monkeypatch):
    base = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(base[:i] + ["new"] + base[i + 1:]), None, None, None) for i in range(60)]
    monkeypatch.setattr(near_duplicates, "REGION", 8)
    got = near_duplicate_table(documents(spark, rows)).collect()
    assert {r["component_id"] for r in got} == {0}


def test_near_copies_are_found_among_many_texts_with_one_template(spark, monkeypatch):
    template, texts = [f"t{i}" for i in range(160)], []
    for i in range(120):
        own = [f"o{i}x{j}" for j in range(40)]
        texts += [template + own, template + [f"c{i}" if j % 8 == 4 else x for j, x in enumerate(own)]]
    sets = [{tuple(x[j:j + 5]) for j in range(len(x) - 4)} for x in texts]
    similar = [(a, b) for b in range(len(sets)) for a in range(b)
               if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    assert similar == [(i, i + 1) for i in range(0, 240, 2)]
    monkeypatch.setattr(near_duplicates, "REGION", 16)
    rows = [(i, " ".join(x), None, None, None) for i, x in enumerate(texts)]
    got = near_duplicate_table(documents(spark, rows)).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {i: i - i % 2 for i in range(240)}


def test_one_document_of_a_group_stays_with_its_columns(spark):
    docs = with_clashing_columns(documents(spark))
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {x[0] for x in groups(sample_rows()) if x[3]}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).distinct().collect()
    same_rows(got, [(i, 1) for i in range(1, 41)] + [(i, 100) for i in range(100, 140)])


def test_empty_table(spark):
    nothing = documents(spark, [])
    for job in (line_table, passage_table, near_duplicate_table):
        assert job(nothing).count() == 0


def test_rows_with_partners_pass_the_filter(spark, monkeypatch):
    rows = spark.range(5000).selectExpr("id", "id % 7 as tie", "'text' as text")
    keys = rows.filter("id % 50 = 3").select("id", "tie")
    passed = likely_partners(rows, keys, ["id", "tie"])
    assert passed.columns == rows.columns
    assert passed.join(keys, ["id", "tie"]).count() == 100 and passed.count() < 120
    # Few bits let more rows pass, and lose none.
    monkeypatch.setattr("fundlens.llm.key_filter.FILTER_WORDS", 1)
    assert 100 < likely_partners(rows, keys, ["id", "tie"]).join(keys, ["id", "tie"], "left").count() <= 5000
    assert likely_partners(rows, keys, ["id", "tie"]).join(keys, ["id", "tie"]).count() == 100
    assert likely_partners(rows, keys.limit(0), ["id", "tie"]).count() == 0


def test_deleting_a_batch_loses_no_line_of_another(spark):
    lines = spark.range(60_000).selectExpr("id", "concat('made-up line number ', id) as text")
    docs = lines.groupBy((F.col("id") % 50).alias("doc_id")).agg(F.array_join(F.collect_list("text"), "\n").alias("text"))
    first, second = docs.filter("doc_id < 25"), docs.filter("doc_id >= 25")
    index = LineIndex.empty(spark).insert(first).insert(second).delete(first.selectExpr("doc_id as id"))
    again = docs.selectExpr("doc_id + 100 as doc_id", "text")
    dropped = {r["doc_id"]: r["n_dropped"] for r in drop_known_lines(again, index).collect()}
    assert dropped == {100 + i: 1200 * (i >= 25) for i in range(50)}
