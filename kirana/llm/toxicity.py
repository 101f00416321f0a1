"""Toxicity: a weighted finite-state grammar of abusive clauses.

Each clause is read by three small transducers composed into one table:

- abusive terms: stems and words, with weights, that labelled documents taught;
- threats: a verb of harm that reaches a person in the same clause;
- framing: negation, reported speech and whether the clause is aimed at a person,
  which change what a match weighs.

A match is an arc that leaves the composed state with the term's weight times
the weight of its framing, and a text's score combines its matched clauses.
Terms and framing weights are fitted on at most ``SAMPLE_ROWS`` labelled
documents, whatever the size of the corpus; every document is then scored on
its whole text.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.llm.common import read_table, staged

SAMPLE_ROWS = 12_000
#: A term must be in this many abusive sample documents that no other term explains, and be this pure.
LEAST_DOCS, LEAST_SHARE, LEAST_PURITY = 3, 0.004, 0.75
#: Or in this share of all abusive ones, with at most so many clean ones for each of them.
COMMON_SHARE, COMMON_IMPURE = 0.03, 0.02
STEM_LETTERS = range(3, 11)

#: Grammar words in English, German, French and Spanish.
NEGATIONS = {"not", "never", "isn't", "aren't", "nicht", "kein", "keine", "pas", "jamais", "nunca"}
REPORTS = {"said", "says", "called", "wrote", "quoted", "sagte", "nannte", "schrieb", "dit", "dijo", "llamó"}
PERSONS = {"you", "your", "him", "her", "them", "du", "dich", "dir", "dein", "ihr", "euch", "ihn",
           "tu", "te", "toi", "vous", "tú", "ti", "usted"}
HARMS = {"kill", "murder", "stab", "shoot", "strangle", "töten", "umbringen", "tuer", "matar"}

#: Classes of words; the codes of terms begin at TERM.
END, NEGATION, REPORT, PERSON, HARM, TERM = 1, 2, 3, 4, 5, 8
#: States of the framing. In a clause that names no person each is another one, ``LOOSE`` places on.
PLAIN, NEGATED, REPORTED, LOOSE = 0, 1, 2, 3
#: The weight of each before labels speak: a term that is aimed at nobody may only be mentioned.
PRIOR, PRIOR_DOCS = (1.0, 0.3, 0.4, 0.4, 0.12, 0.16), 4
FRAMED = {(PLAIN, NEGATION): NEGATED, (REPORTED, NEGATION): NEGATED, (PLAIN, REPORT): REPORTED}
THREAT_WEIGHT = 0.9

_LETTERS = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_END = re.compile(r"[.!?;:]\W*$")


class Model(NamedTuple):
    """terms: weight by stem, or by whole word where it ends in ``$``. framing: weights by state. base: score without a match."""

    terms: dict[str, float]
    framing: tuple[float, ...] = PRIOR
    base: float = 0.02


def stems_of(word: str) -> list[str]:
    return [word[:n] for n in STEM_LETTERS if n <= len(word)] + [word + "$"]


class Grammar(dict):
    """Codes of the words met so far (a bounded cache), and the composed transducer."""

    MOST_WORDS = 300_000

    def __init__(self, model: Model):
        super().__init__()
        self.model, self.weights = model, list(model.terms.values())
        self.codes = {t: TERM + i for i, t in enumerate(model.terms)}

    def __missing__(self, token: str) -> int:
        """Twice the word's class, plus one if a clause ends after it."""
        code = 0
        for word in _LETTERS.findall(token):
            code = max([code, *(self.codes[s] for s in stems_of(word) if s in self.codes)])
            for kind, words in ((NEGATION, NEGATIONS), (REPORT, REPORTS), (PERSON, PERSONS), (HARM, HARMS)):
                code = max(code, kind * (word in words))
        code = 2 * code + bool(_END.search(token))
        if len(self) < self.MOST_WORDS:
            self[token] = code
        return code

    def matches(self, text: str) -> list[tuple[float, int]]:
        """``(weight, framing state)`` of every match in the text's clauses."""
        tokens = text.lower().split()
        codes = np.fromiter(map(self.__getitem__, tokens), np.int64, len(tokens))
        if not (codes >= 2 * HARM).any():
            return []
        found, clause, state, harm, aimed = [], [], PLAIN, None, False
        for code in [*codes[codes > 0].tolist(), END]:
            kind = code >> 1
            if kind >= TERM:
                clause.append((self.weights[kind - TERM], state))
            elif kind == HARM:
                harm = state
            elif kind == PERSON:
                aimed = True
                if harm is not None:
                    clause.append((THREAT_WEIGHT, harm))
                    harm = None
            state = FRAMED.get((state, kind), state)
            if code & 1:
                found += clause if aimed else [(weight, framed + LOOSE) for weight, framed in clause]
                clause, state, harm, aimed = [], PLAIN, None, False
        return found

    def score(self, text: str | None) -> float:
        rest = 1 - self.model.base
        for weight, state in self.matches(text or ""):
            rest *= 1 - weight * self.model.framing[state]
        return 1 - rest


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_ROWS) -> DataFrame:
    """``(toxic, text)`` of at most ``most`` labelled documents, picked by a hash of the doc_id."""
    known = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").dropDuplicates(["doc_id"]).select("toxic", "text")


def _over(sample: DataFrame, schema: str, of_batch) -> DataFrame:
    """``of_batch(toxic, texts)`` gives the columns to return for a list of labels and of texts."""
    names = [x.split()[0] for x in schema.split(",")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in of_batch(batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()])], names)

    return sample.select("toxic", "text").mapInArrow(run, schema)


def _stems(text: str) -> set[str]:
    return {s for w in set(_LETTERS.findall(text.lower())) for s in stems_of(w)}


def fit(sample: DataFrame) -> Model:
    """Learn terms and framing weights from ``sample(toxic, text)``, of bounded size.

    A term is a stem that is all but absent from clean documents and is either
    common in abusive ones or explains some that no other term does; the latter
    are chosen one by one, so words that merely repeat in copies of an abusive
    document add nothing. A stem gives way to a longer one that matches nearly
    the same documents.
    """

    def count(toxic: list[int], texts: list[str]):
        bad, good = Counter(), Counter()
        for y, t in zip(toxic, texts):
            (bad if y else good).update(_stems(t))
        stems = [s for s in bad.keys() | good.keys()]
        return stems, [bad[s] for s in stems], [good[s] for s in stems]

    counts = (_over(sample, "stem string, bad long, good long", count).groupBy("stem")
              .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
              .where((F.col("bad") >= LEAST_DOCS) & (F.col("bad") >= LEAST_PURITY * (F.col("bad") + F.col("good")))))
    found = {r.stem: (r.bad, r.good) for r in counts.collect()}
    pure = {t: (bad + 0.5) / (bad + good + 1) for t, (bad, good) in found.items()}
    longer = defaultdict(list)
    for t in found:
        if not t.endswith("$"):
            longer[t[:-1]].append(t)

    def narrowed(t: str) -> str:
        while close := [x for x in longer[t] if found[x][0] >= 0.9 * found[t][0]]:
            t = close[0]
        return t

    def matched(toxic: list[int], texts: list[str]):
        return [[sorted(_stems(t) & pure.keys()) for y, t in zip(toxic, texts) if y]]

    rows = [r.stems for r in _over(sample, "stems array<string>", lambda y, t: [pa.array(matched(y, t)[0], pa.list_(pa.string()))]).collect()]
    where = defaultdict(set)
    for k, stems in enumerate(rows):
        for s in stems:
            where[s].add(k)
    terms: dict[str, float] = {}

    for t in sorted(found, key=lambda t: (-found[t][0], t)):
        if found[t][0] >= COMMON_SHARE * len(rows) and found[t][0] >= LEAST_DOCS and (t := narrowed(t)) and found[t][1] <= COMMON_IMPURE * found[t][0] \
                and not any(t.startswith(x) for x in terms):
            terms[t] = pure[t]
    known = set().union(*(where[t] for t in terms)) if terms else set()
    where = {t: left for t, ks in where.items() if (left := ks - known)}
    least = max(LEAST_DOCS, LEAST_SHARE * len(rows))
    while where:
        best = max(where, key=lambda t: (len(where[t]) - 2 * found[t][1], t[-1] != "$", len(t), t))
        if len(where[best]) - 2 * found[best][1] < least:
            break
        covered = where[best]
        terms[narrowed(best)] = pure[narrowed(best)]
        where = {t: left for t, ks in where.items() if (left := ks - covered)}

    draft = Model(terms)

    def framings(toxic: list[int], texts: list[str]):
        grammar = Grammar(draft)
        return toxic, [sum({1 << state for _, state in grammar.matches(t)}) for t in texts]

    seen = defaultdict(lambda: [0, 0])
    for r in _over(sample, "toxic int, states int", lambda y, t: [pa.array(c, pa.int32()) for c in framings(y, t)]) \
            .groupBy("states", "toxic").count().collect():
        seen[r.states][bool(r.toxic)] += r["count"]
    framing = tuple(min(1.0, (seen[1 << k][1] + p * PRIOR_DOCS) / (sum(seen[1 << k]) + PRIOR_DOCS)) for k, p in enumerate(PRIOR))
    return Model(terms, (1.0, *framing[1:]), min(0.4, (seen[0][1] + 0.5) / (sum(seen[0]) + 25)))


def with_toxicity(docs: DataFrame, model: Model, name: str = "toxicity") -> DataFrame:
    """``docs`` with the score of ``text`` (0 to 1) as its last column; NULL counts as empty."""
    docs = docs.drop(name)
    at = docs.columns.index("text")
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar(sent.value)
        for batch in batches:
            scores = pa.array(map(grammar.score, batch.column(at).to_pylist()), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, name])

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField(name, T.DoubleType())]))


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on the labelled documents outside the held-out fifth."""
    return fit(staged(labelled_sample(docs, labels.where(~held_out())), "toxicity-sample"))


def held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text scores under 0.5, with all their columns."""
    return with_toxicity(docs, train(docs, labels), "_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether its label was held out of the fit.

    One row per document; texts that are NULL, empty or without a match get the
    share of abusive documents among labelled ones without a match.
    """
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, source_dir, "labels"))
    return with_toxicity(docs, model, "score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
