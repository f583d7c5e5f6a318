"""Toxicity by a weighted grammar over clauses.

A lexicon learned from labelled documents turns words into symbols: insults, threats,
persons, negations and words that report speech. Small transducers read the symbols of a
clause and mark its insults as aimed at somebody ("you are an idiot"), threatening ("I
will kill you"), denied ("not an idiot") or reported ("he said: idiot"). They are composed
into one transducer, which reads every clause of a text once. Insults and marks weigh what
labelled documents teach; the clause that weighs most decides for the marks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import Any, NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.llm.storage import stored
from fundlens.llm.words import slices

# Labelled documents that the weights are learned from, at most.
MOST_LABELLED = 12_000
MOST_TERMS = 3_000
LEAST_TOXIC = 3
STEMS = (4, 5, 6, 7)
WORD = re.compile(r"[^\W\d_]+")
# Terms of at least this weight are read as insults.
INSULT = 1.0
# Words of English, German, French and Spanish that change what a clause says.
SYMBOLS = {
    "threat": "kill hurt destroy burn töten schlagen tuer frapper matar golpear",
    "person": "you your he him she they them du dich ihr euch sie vous toi te tu usted ustedes",
    "negation": "not never no kein nicht nie pas jamais ne nunca",
    "report": "said says wrote claimed called sagte schrieb nannte dit écrit dijo escribió",
}
CLAUSE_END = re.compile(r"[.;!?\n]+")
NO_LETTERS = re.compile(r"[^\w. ]+|[\d_]+")
# Characters of a text that are read at a time.
PIECE = 1 << 20
# What a mark adds to the log-odds where labelled documents do not say otherwise.
MARKS = {"threat": 2.0, "aimed": 0.5, "denied": -1.0, "reported": -0.5}


class Transducer(NamedTuple):
    """Reads symbols and writes symbols with marks.

    ``arcs`` maps (state, symbol) to (next state, symbol written, marks). Any other
    symbol is copied and leaves the state as it is; "end" leads back to the start.
    """

    start: Any
    arcs: dict

    def step(self, state, symbol: str) -> tuple[Any, str, frozenset]:
        if symbol == "end":
            return self.start, symbol, frozenset()
        return self.arcs.get((state, symbol), (state, symbol, frozenset()))


def pattern(*arcs: tuple[str, str, str, str, str]) -> Transducer:
    """A transducer from rows of (state, symbol, next state, symbol written, mark)."""
    return Transducer("", {(state, symbol): (after, out, frozenset([mark] if mark else []))
                           for state, symbol, after, out, mark in arcs})


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The transducer that passes what ``first`` writes on to ``second``; marks add up."""
    start = (first.start, second.start)
    arcs, known, waiting = {}, {start}, [start]
    while waiting:
        a, b = state = waiting.pop()
        for symbol in ("insult", *SYMBOLS):
            a_next, passed, marks = first.step(a, symbol)
            b_next, out, more = second.step(b, passed)
            after = (a_next, b_next)
            arcs[state, symbol] = after, out, marks | more
            if after not in known:
                known.add(after)
                waiting.append(after)
    return Transducer(start, arcs)


THREATS = pattern(("", "threat", "verb", "word", ""), ("verb", "person", "", "menace", ""))
PERSONS = pattern(
    ("", "person", "person", "word", ""), ("person", "insult", "person", "insult", "aimed"),
    ("", "insult", "insult", "insult", ""), ("insult", "person", "person", "insult", "aimed"),
    *[(state, "menace", "person", "insult", "threat") for state in ("", "person", "insult")])
NEGATIONS = pattern(("", "negation", "not", "word", ""), ("not", "insult", "not", "insult", "denied"))
REPORTS = pattern(("", "report", "said", "word", ""), ("said", "insult", "said", "insult", "reported"))
GRAMMAR = reduce(compose, [THREATS, PERSONS, NEGATIONS, REPORTS])


class Weights(NamedTuple):
    """Log-odds: of a term (for one occurrence, for more), of a mark, and of any text."""

    terms: dict[str, tuple[float, float]]
    marks: dict[str, float]
    bias: float


def terms(text: str) -> Counter:
    """Words of a text and the stems of longer ones, with their counts."""
    out: Counter = Counter()
    for word, n in Counter(WORD.findall(text.lower())).items():
        out[word + " "] += n
        for size in STEMS:
            if len(word) > size:
                out[word[:size]] += n
    return out


def lexicon(names: Iterable[str], insults: Iterable[str] = ()) -> ahocorasick.Automaton:
    """Finds each word that is, or begins with, a term, and all words with a symbol."""
    insults = set(insults)
    entries = {name: (name, "insult" if name in insults else "") for name in names}
    for symbol, words in SYMBOLS.items():
        for word in words.split():
            entries[word + " "] = entries.get(word + " ", ("", ""))[0], symbol
    entries[". "] = "", "end"
    found = ahocorasick.Automaton()
    for entry, value in entries.items():
        found.add_word(" " + entry, value)
    found.make_automaton()
    return found


def read(text: str, words: ahocorasick.Automaton) -> tuple[Counter, set[frozenset]]:
    """Terms of a text with their counts, and the different marks of its insults."""
    seen: Counter = Counter()
    readings, state, start = set(), GRAMMAR.start, 0
    text = text.lower()
    while start < len(text):
        # Pieces end between words; the clause goes on in the next one.
        stop = text.find(" ", start + PIECE)
        stop = len(text) if stop < 0 else stop
        plain = NO_LETTERS.sub(" ", CLAUSE_END.sub(" . ", text[start:stop]))
        for _, (term, symbol) in words.iter(f" {plain} "):
            if term:
                seen[term] += 1
            if symbol:
                state, out, marks = GRAMMAR.step(state, symbol)
                if out == "insult":
                    readings.add(marks)
        start = stop
    return seen, readings


def log_odds(text: str, words: ahocorasick.Automaton, weights: Weights) -> float:
    """Score of a text: its terms, counted once and once more if repeated, and the marks
    of the clause in which they weigh most."""
    seen, readings = read(text, words)
    odds = weights.bias
    for term, n in seen.items():
        once, again = weights.terms[term]
        odds += once + again * (n > 1)
    return odds + max((sum(weights.marks[m] for m in marks) for marks in readings), default=0.0)


def labelled_sample(docs: DataFrame, labels: DataFrame, usable: Column) -> DataFrame:
    """(text, toxic) of at most MOST_LABELLED labelled documents, picked by a hash."""
    picked = labels.filter(usable & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col("toxic").cast("int").alias("toxic")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED)
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(picked), "doc_id").select("text", "toxic")


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and how many other documents have a term, one row per batch."""
    for batch in slices(batches):
        counts = Counter(), Counter()
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(),
                               strict=True):
            counts[bool(toxic)].update(terms(text).keys())
        known = [*counts[1]]
        yield pa.RecordBatch.from_arrays([
            pa.array(known, pa.string()), pa.array([counts[1][x] for x in known], pa.int64()),
            pa.array([counts[0][x] for x in known], pa.int64())], ["term", "toxic", "other"])


def fitted(rows: list[tuple[int, list[int]]], n: int, turns: int = 400, rate: float = 0.5,
           sparse: float = 2e-4) -> tuple[np.ndarray, float]:
    """Logistic regression with an absolute penalty, by proximal gradient steps."""
    labels = np.array([y for y, _ in rows], float)
    row = np.repeat(np.arange(len(rows)), [len(x) for _, x in rows])
    column = np.array([c for _, x in rows for c in x], int)
    weights, momentum, bias = np.zeros(n), np.zeros(n), 0.0
    size = np.maximum(np.bincount(column, minlength=n) / len(rows), 1e-9)
    for _ in range(turns):
        odds = bias + np.bincount(row, weights[column], minlength=len(rows))
        error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels
        slope = np.bincount(column, error[row], minlength=n) / len(rows)
        # Rare terms get longer steps, so that they are learned as fast as common ones.
        step = rate / np.sqrt(size)
        momentum = 0.8 * momentum - step * slope
        weights = weights + momentum
        weights = np.sign(weights) * np.maximum(0, np.abs(weights) - step * sparse)
        bias -= rate * error.mean()
    return weights, bias


def fitted_marks(rows: list[tuple[int, float, list[list[str]]]], turns: int = 300, rate: float = 2.0,
                 sparse: float = 2e-3) -> dict[str, float]:
    """Weights of the marks, given (label, log-odds of the terms, marks of each reading).

    They stay at ``MARKS`` unless leaving them explains the labels better.
    """
    names = [*MARKS]
    kinds = sorted({tuple(sorted(r)) for _, _, readings in rows for r in readings})
    if not kinds:
        return dict(MARKS)
    holds = np.array([[name in kind for name in names] for kind in kinds], float)
    number = {kind: i for i, kind in enumerate(kinds)}
    present = np.zeros((len(rows), len(kinds)), bool)
    for i, (_, _, readings) in enumerate(rows):
        present[i, [number[tuple(sorted(r))] for r in readings]] = True
    labels, odds = np.array([r[0] for r in rows], float), np.array([r[1] for r in rows])
    prior = np.array([MARKS[name] for name in names])
    weights = prior.copy()
    for _ in range(turns):
        worst = np.where(present, holds @ weights, -np.inf).argmax(axis=1)
        marks = holds[worst] * present.any(axis=1)[:, None]
        error = 1 / (1 + np.exp(-np.clip(odds + marks @ weights, -30, 30))) - labels
        moved = weights - rate * (error @ marks) / len(rows) - prior
        weights = prior + np.sign(moved) * np.maximum(0, np.abs(moved) - rate * sparse)
    return dict(zip(names, weights.tolist(), strict=True))


def learn(docs: DataFrame, labels: DataFrame, usable: Column) -> Weights:
    """Weights of insulting terms, then of the marks of their clauses.

    Terms are those that many more toxic than other documents have.
    """
    sample = stored(labelled_sample(docs, labels, usable), "labelled")
    total = sample.agg(F.count("*"), F.sum("toxic")).first()
    toxic = int(total[1] or 0)
    if not toxic or toxic == total[0]:
        return Weights({}, dict.fromkeys(MARKS, 0.0), 5.0 if toxic else -5.0)
    rate = F.log((F.col("toxic") + 0.5) / (toxic + 1.0)) - F.log(
        (F.col("other") + 0.5) / (total[0] - toxic + 1.0))
    chosen = (sample.mapInArrow(count_terms, "term string, toxic long, other long")
              .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
              .filter(F.col("toxic") >= LEAST_TOXIC).withColumn("lift", rate).filter("lift > 1")
              .orderBy(F.desc(F.col("lift") * F.sqrt("toxic")), "term").limit(MOST_TERMS)
              .select("term").collect())
    names = [r["term"] for r in chosen]
    places = {name: i for i, name in enumerate(names)}

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = lexicon(names)
        for batch in slices(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                found = [(places[t], n) for t, n in read(text, words)[0].items()]
                rows.append([2 * i for i, _ in found] + [2 * i + 1 for i, n in found if n > 1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array(rows, pa.list_(pa.int32()))], ["toxic", "found"])

    rows = [(r["toxic"], r["found"]) for r in
            sample.mapInArrow(features, "toxic int, found array<int>").collect()]
    values, bias = fitted(rows, 2 * len(names))
    weights = Weights({name: (float(values[2 * i]), float(values[2 * i + 1])) for i, name in enumerate(names)
                       if values[2 * i] or values[2 * i + 1]}, dict.fromkeys(MARKS, 0.0), float(bias))

    def clauses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = lexicon_of(weights)
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array([log_odds(x, words, weights) for x in texts], pa.float64()),
                 pa.array([[[*marks] for marks in read(x, words)[1]] for x in texts],
                          pa.list_(pa.list_(pa.string())))], ["toxic", "odds", "readings"])

    read_clauses = sample.mapInArrow(clauses, "toxic int, odds double, readings array<array<string>>").collect()
    return weights._replace(marks=fitted_marks([tuple(r) for r in read_clauses]))


def lexicon_of(weights: Weights) -> ahocorasick.Automaton:
    """The lexicon of all weighted terms, the heavy ones as insults."""
    return lexicon(weights.terms, [t for t, (once, _) in weights.terms.items() if once >= INSULT])


def toxicity_score(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> Column:
    """A column function of ``text``: probability that a document is toxic.

    Learns from the labels (doc_id, toxic) for which ``usable`` holds. Missing and
    empty texts get the score of a text without insults.
    """
    weights = learn(docs, labels, F.lit(True) if usable is None else usable)

    def score(texts: pa.Array) -> pa.Array:
        words = lexicon_of(weights)
        odds = np.array([log_odds(x.as_py() or "", words, weights) for x in texts], float)
        return pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))))

    return F.arrow_udf(score, "double")(F.col("text"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, by id, whose labels are never learned from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def toxicity_table(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: whether it is held out, its score, and the verdict at one half."""
    score = toxicity_score(docs, labels, ~held_out())
    return docs.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not toxic, with all their columns."""
    rows = docs.select(F.struct("*").alias("row"), F.col("text").alias("text"))
    return rows.filter(toxicity_score(docs, labels) < 0.5).select("row.*")
