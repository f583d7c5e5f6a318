"""Personal data in text: fixed formats, and identifiers found by their context.

E-mail addresses, IP addresses, card and phone numbers have formats of their own.
These matches are the seeds of a bootstrap: the two words before an identifier are
a lexical pattern, and pattern and identifier support each other in a graph. A
pattern is trusted as far as what follows it is known to be personal data, an
identifier as far as its best pattern. After a few turns, whatever follows a
trusted pattern is personal data too, such as numbers in unusual notation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.storage import stored
from fundlens.llm.words import slices

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# What may be an identifier in another notation: groups of digits with six in all, or
# a word with six digits or an @. Longer groups are numbers of their own.
GROUPS = re.compile(r"(?<![^\x20\x09-\x0D(])\(?[0-9]{1,8}(?:[\x20()./-]{1,3}[0-9]{1,8})+(?![0-9A-Za-z])")
LOOSE = re.compile(r"[^\x20\x09-\x0D]*[0-9@][^\x20\x09-\x0D]*")
BEFORE = re.compile(r"([^\W\d_]+)\W+([^\W\d_]+)[\x20:=#(]*$")
CONTEXT = 60
LEAST_DIGITS = 6
TURNS = 3
# A pattern needs so many different known identifiers, and such a share of them.
LEAST_SEEDS = 3
TRUSTED = 0.8


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at)
        start = at
        while domain and start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at:
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def known_formats(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of all matches of the fixed formats, in order."""
    found = [(a, "email", b) for a, b in emails(text)]
    for m in IP.finditer(text):
        if all(int(part[-9:]) <= 255 and len(part.lstrip("0")) <= 3 for part in m[0].split(".")):
            found.append((m.start(), "ip", m.end()))
    for m in CARD.finditer(text):
        if 14 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(digits):
            found.append((m.start(), "card", m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((m.start(), "phone", m.end()))
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[1])))


def joined(spans) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)


def candidates(text: str, known) -> Iterator[tuple[str, str, str | None, int, int]]:
    """(pattern, identifier, kind, start, end) of known and of possible identifiers."""
    taken, at = [(a, b) for a, _, b in known], 0
    loose, start = [], 0
    for a, b in [*taken, (len(text), len(text))]:
        loose += [(m.start(), None, m.end()) for m in GROUPS.finditer(text, start, max(start, a))
                  if " " in m[0] and sum("0" <= c <= "9" for c in m[0]) >= LEAST_DIGITS]
        start = max(start, b)
    taken = sorted(taken + [(a, b) for a, _, b in loose])
    for m in LOOSE.finditer(text):
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        if at < len(taken) and taken[at][0] < m.end():
            continue
        if "@" in m[0].strip("@") or sum("0" <= c <= "9" for c in m[0]) >= LEAST_DIGITS:
            loose.append((m.start(), None, m.end()))
    for start, kind, end in [*known, *loose]:
        if before := BEFORE.search(text[max(0, start - CONTEXT):start]):
            yield f"{before[1]} {before[2]}".lower(), text[start:end], kind, start, end


FOUND = ("doc_id long, n array<long>, base string, slots array<struct<pattern:string,value:string,"
         "kind:string,start:int,end:int>>")


def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        counts, base, slots = [], [], []
        for text in batch.column("text").to_pylist():
            known = known_formats(text)
            counts.append([sum(x[1] == kind for x in known) for kind in KINDS])
            base.append(joined(known))
            slots.append([dict(zip(("pattern", "value", "kind", "start", "end"), x, strict=True))
                          for x in candidates(text, known)])
        slot = pa.struct([("pattern", pa.string()), ("value", pa.string()), ("kind", pa.string()),
                          ("start", pa.int32()), ("end", pa.int32())])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.list_(pa.int64())), pa.array(base),
             pa.array(slots, pa.list_(slot))], ["doc_id", "n", "base", "slots"])


def trusted_patterns(slots: DataFrame) -> DataFrame:
    """(pattern, kind) of contexts that personal data of one kind nearly always follows.

    ``slots`` has the columns pattern, value and kind, null for an identifier not
    known yet. Each turn scores patterns by the mean trust in their identifiers,
    and unknown identifiers by their best pattern.
    """
    edges = stored(slots.groupBy("pattern", F.xxhash64("value").alias("value")).agg(
        F.max("kind").alias("kind")), "pattern-edges")
    # Only patterns with enough known identifiers can ever be trusted.
    seeds = edges.filter("kind is not null").groupBy("pattern", "kind").agg(F.count("*").alias("n"))
    seeds = seeds.groupBy("pattern").agg(F.max(F.struct("n", "kind")).alias("best")).filter(
        F.col("best.n") >= LEAST_SEEDS).select("pattern", F.col("best.kind").alias("leads_to"))
    edges = stored(edges.join(seeds, "pattern").withColumn("trust", F.when(
        F.col("kind").isNull(), 0.0).otherwise((F.col("kind") == F.col("leads_to")).cast("double"))),
        "pattern-edges")
    for _ in range(TURNS):
        scores = edges.groupBy("pattern").agg(F.avg("trust").alias("score"))
        values = edges.join(scores, "pattern").groupBy("value").agg(F.max("score").alias("support"))
        edges = stored(edges.join(values, "value").withColumn("trust", F.when(
            F.col("kind").isNull(), F.col("support")).otherwise(F.col("trust"))).drop("support"),
            "pattern-edges")
    return edges.groupBy("pattern", F.col("leads_to").alias("kind")).agg(
        F.avg("trust").alias("score")).filter(F.col("score") >= TRUSTED).drop("score")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, n, base, spans) per document.

    n counts the matches of the fixed formats by kind; base lists them and spans
    lists them with what the bootstrap adds, as kind:start:end in code points, end
    exclusive. A missing text has none.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = stored(rows.mapInArrow(scan, FOUND).withColumn("row", F.monotonically_increasing_id()),
                   "personal-data")
    slots = found.select("row", F.explode("slots").alias("slot")).select("row", "slot.*")
    trusted = trusted_patterns(slots.select("pattern", "value", "kind"))
    new = slots.filter("kind is null").drop("kind").join(trusted, "pattern").groupBy("row").agg(
        F.collect_list(F.struct("start", "kind", "end")).alias("new"))
    known = F.transform(F.filter(F.split("base", ","), lambda x: x != ""), lambda x: F.struct(
        F.split(x, ":")[1].cast("int").alias("start"), F.split(x, ":")[0].alias("kind"),
        F.split(x, ":")[2].cast("int").alias("end")))
    order = F.array(*map(F.lit, KINDS))
    # Sorted by start, then kind in the order of KINDS.
    every = F.array_sort(F.transform(F.concat(known, F.col("new")), lambda x: F.struct(
        x["start"].alias("start"), F.array_position(order, x["kind"]).alias("k"), x["kind"].alias("kind"),
        x["end"].alias("end"))))
    spans = F.array_join(F.transform(every, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return found.join(new, "row", "left").select(
        "doc_id", "n", "base", F.when(F.col("new").isNull(), F.col("base")).otherwise(spans).alias("spans"))


def personal_data_table(docs: DataFrame) -> DataFrame:
    """Per document: matches by kind, a digest of their places, and all spans found."""
    found = find_personal_data(docs)
    return found.select(
        "doc_id", *[F.col("n")[i].alias(f"n_{kind}") for i, kind in enumerate(KINDS)],
        F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"), "spans")
