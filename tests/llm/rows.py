"""Small made-up documents shared by the tests of this folder."""

import random
import re

from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
NO_ID = 2 ** 63 - 1


def words_of(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, text or "")


def lower_ascii(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def sample_rows(n=60, seed=3):
    """Random prose with copies, near copies, shared passages, and odd rows."""
    rng = random.Random(seed)
    lexicon = ["".join(rng.choices("abcdeéßñ", k=rng.randint(2, 7))) for _ in range(400)]
    passage = " ".join(rng.choices(lexicon, k=70))
    texts = []
    for i in range(n):
        words = rng.choices(lexicon, k=rng.choice([3, 12, 80, 200]))
        text = "\n".join(" ".join(words[j:j + 12]) + "." for j in range(0, len(words), 12))
        if i % 5 == 1:
            text += "\n" + passage
        if i % 7 == 2:
            text = texts[rng.randrange(len(texts))]
        if i % 7 == 3 and texts[-1]:
            text = texts[-1] + " extra"
        texts.append(text)
    rows = [(i, t, "en", f"s{i % 4}", len(t)) for i, t in enumerate(texts)]
    odd = [(900, None, None, None, None), (901, "", "en", "s1", 0), (902, " \t\n", "en", "s1", 3),
           (None, texts[8], "en", "s2", 1), (903, "😀 " * 60, "xx", "s2", 1), (904, "x", "en", None, 1),
           (905, ("long line " * 9 + "\n") * 300, "en", "s0", 1)]
    return [*rows, *odd, rows[10], rows[10]]


def documents(spark, rows=None):
    return spark.createDataFrame(sample_rows() if rows is None else rows, SCHEMA).repartition(3)


def with_clashing_columns(docs):
    """The documents with extra columns named as a job might name its own."""
    names = ["row", "id", "tie", "size", "found", "n", "region", "place", "at", "part", "draw", "gone"]
    return docs.withColumns({name: F.lit("mine") for name in names})


def same_rows(got, expected):
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, map(tuple, expected)))
