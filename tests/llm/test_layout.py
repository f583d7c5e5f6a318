"""Shards, source mixtures, fingerprints and the whole pipeline."""

import hashlib
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fundlens.llm.fingerprints import fingerprint, fingerprint_table
from fundlens.llm.mixing import mixed_documents, mixing_table
from fundlens.llm.sharding import feistel, permuted, shard_documents, shard_rows, walk_length
from tests.llm.rows import documents, same_rows, sample_rows, with_clashing_columns, words_of


@pytest.mark.parametrize("n", [1, 2, 7, 1000, 4099])
def test_permutation(spark, n):
    rows = spark.range(n)
    place = permuted(rows["id"], n, 7, walk_length(spark, n, 7))
    assert sorted(r[0] for r in rows.select(place).collect()) == [*range(n)]


def test_shards(spark):
    got = shard_documents(documents(spark)).collect()
    counts = Counter(r["shard"] for r in got)
    assert set(counts) == set(range(16)) and max(counts.values()) - min(counts.values()) <= 1
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == [*range(len(s))] for s in slots.values())
    texts = [((t or "").encode(), i) for i, t, *_ in sample_rows()]
    same_rows([(r["doc_id"], r["size"], r["text_crc32"]) for r in got],
              [(i, len(t) + 1, zlib.crc32(t)) for t, i in texts])
    same_rows(shard_documents(documents(spark).repartition(7)).collect(), got)


def targets(sizes):
    """Words per source by dealing the excess again until none is above its bound."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    out, left, free = {}, sum(sizes.values()), set(names)
    while free:
        level = left / sum(weights[s] for s in free)
        over = {s for s in free if level * weights[s] > 3 * sizes[s]}
        for s in over or free:
            out[s] = 3 * sizes[s] if over else level * weights[s]
        left -= sum(out[s] for s in over)
        free = free - over if over else set()
    return out


def test_mixture(spark):
    rows = sample_rows(400)
    sizes, source = Counter(), {}
    for i, text, _, s, _ in rows:
        sizes[s] += len(words_of(text))
        source[i] = s
    got = mixing_table(documents(spark, rows)).collect()
    expected, taken = targets(sizes), Counter()
    for r in got:
        s = source[r["doc_id"]] if r["doc_id"] is not None else "s2"
        assert r["source_size"] == sizes[s] and r["target"] == pytest.approx(expected[s])
        assert r["taken"] <= 3 * r["size"]
        taken[s] += r["taken"]
    for s, words in taken.items():
        assert abs(words - expected[s]) <= max(12, 0.03 * expected[s])
    same_rows(mixing_table(documents(spark, rows).repartition(5)).collect(), got)
    docs = with_clashing_columns(documents(spark, rows))
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r["copies"] for r in got)


def test_fingerprints(spark):
    rows = [r for r in sample_rows() if r[0] is not None]
    rows = [*{r[0]: r for r in rows}.values()]
    got = {r["doc_id"]: r for r in fingerprint_table(documents(spark, rows)).collect()}
    order = sorted(rows, key=lambda r: -r[0])
    by_text = defaultdict(set)
    for (i, text, *_), (_, following, *_) in zip(order, order[1:] + order[:1], strict=True):
        text, following = text or "", following or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert got[i]["n_chars"] == len(text)
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        by_text[text].add(got[i]["fingerprint"])
        by_text[edited].add(got[i]["edited_fingerprint"])
    assert all(len(prints) == 1 for prints in by_text.values())
    assert len({p for prints in by_text.values() for p in prints}) == len(by_text)
    long = [r for r in got.values() if r["n_chars"] > 400]
    assert sum(r["near_edited"] > r["near_next"] for r in long) >= 0.8 * len(long)
    assert all(0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1 for r in got.values())


def test_empty_tables(spark):
    nothing = documents(spark, [])
    for job in (shard_documents, mixing_table, mixed_documents, fingerprint_table):
        assert job(nothing).count() == 0


def test_pipeline(spark, scratch_dir):
    rows = sample_rows(200)
    documents(spark, rows).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, 0) for i in range(50)], "doc_id long, toxic int").write.parquet(
        f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([("q", " ".join(words_of(rows[25][1])[:12]))], "item_id string, text string"
                          ).write.parquet(f"{scratch_dir}/benchmark.parquet")
    got = corpus_pipeline.run(spark, scratch_dir)
    assert got.columns == [*documents(spark, rows).columns, "shard", "slot"]
    ids = {r["doc_id"] for r in got.select("doc_id").collect()}
    assert ids and 25 not in ids
    same = shard_rows(got, ["doc_id"])
    assert same.columns == got.columns


def test_fingerprints_add_up_over_paragraphs(spark):
    parts = ["One thing.", "  Another, with more", "", "a third! ", "... | ...", "One thing."]
    texts = ["\n".join(parts), "\n".join(reversed(parts)), "\n".join(parts[:3]), "\n".join(parts[3:]), "\n".join(parts[:5])]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    whole, turned, first, rest, shorter = (r["f"] for r in df.select(
        "i", fingerprint(F.col("text")).alias("f")).orderBy("i").collect())
    assert whole == turned and whole != shorter
    assert whole["n"] == first["n"] + rest["n"] == 5
    assert whole["identity"] == [(a + b) % 2 ** 32 for a, b in zip(first["identity"], rest["identity"], strict=True)]
    # So few clauses leave no carry between the packed counts.
    assert whole["lanes"] == [a + b for a, b in zip(first["lanes"], rest["lanes"], strict=True)]


def test_very_large_row_numbers_keep_places_of_their_own(spark):
    n, step = 2 ** 60, 2 ** 30
    rows = spark.range(2000).select((F.col("id") * step + n // 2).alias("id"))
    places = {r["place"] for r in rows.select(feistel(F.col("id"), n, 7).alias("place")).collect()}
    assert len(places) == 2000 and 0 <= min(places) and max(places) < n


def test_columns_named_shard_in_other_letters_are_replaced(spark, scratch_dir):
    docs = documents(spark).withColumn("Shard", F.lit("mine")).withColumn("SLOT", F.lit("mine"))
    sharded = shard_rows(docs, ["doc_id", "text"])
    sharded.write.parquet(f"{scratch_dir}/sharded")
    assert sharded.columns == [*documents(spark).columns, "shard", "slot"]
