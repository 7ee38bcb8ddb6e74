"""Toxic passages by maximum-scoring segments of token log-odds.

Every word has log-odds of occurring in toxic rather than clean documents.  Counts are smoothed by a
hierarchy of Dirichlet priors: the overall share of toxic documents is the prior of a four-letter
beginning, that is the prior of a six-letter one, and that of the word, so rare forms lean on the
forms they share a beginning with.  A beginning counts its different words, not their documents, or
else one frequent harmless word would speak for all the others.  Less a fixed cost per word, the log-odds of a text make a walk
that falls in clean stretches; one linear scan finds all its maximal rising segments.

How high the best segment of n clean words gets by chance follows an extreme-value law, so a segment
of score s is expected ``K * n * exp(-lambda * s)`` times.  Segments expected less than ``RARE``
times are significant.  A document's evidence adds up over them, and a logistic curve fitted on
labelled documents that gave no word counts turns it into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealsmith.llm.common import whole_text

WORD = re.compile(r"\w+")
STEMS = (4, 6)
PRIOR = 5.0
LEAST_DOCUMENTS = 3
COST = 1.5
RARE = 0.01
TABLE_SIZE = 300_000
RESULT = "struct<score:double,passages:array<struct<start:int,end:int,score:double,expected:double>>>"


def keys(word: str) -> list[str]:
    """The beginnings a word leans on, marked by a star, from short to long, and the word."""
    return [word[:n] + "*" for n in STEMS if len(word) > n] + [word]


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(start, end, score)`` in order, in linear time.

    A segment is maximal if no part of it and nothing around it scores higher.  ``link`` leads from
    a candidate to the last one before it that starts from a lower total.
    """
    totals = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float]] = []
    link: list[int] = []
    for i in np.flatnonzero(scores > 0).tolist():
        start, low, high = i, totals[i], totals[i + 1]
        at = len(found) - 1
        while True:
            while at >= 0 and found[at][2] >= low:
                at = link[at]
            if at < 0 or found[at][3] >= high:
                break
            start, low = found[at][0], found[at][2]
            del found[at:], link[at:]
            at -= 1
        found.append((start, i + 1, low, high))
        link.append(at)
    return [(start, end, float(high - low)) for start, end, low, high in found]


@dataclass
class ToxicityModel:
    """Word log-odds, the extreme-value law of clean text, and the curve from evidence to probability."""

    odds: dict[str, float]
    base: float
    decay: float = 1.0
    constant: float = 0.1
    curve: tuple[float, float] | None = None

    def score_of(self, word: str) -> float:
        """The log-odds under the longest known key, less the cost of a word."""
        return next((self.odds[k] for k in reversed(keys(word)) if k in self.odds), 0.0) - COST

    @cached_property
    def table(self) -> dict[str, float]:
        model = self

        class Scores(dict):
            def __missing__(self, word: str) -> float:
                if len(self) >= TABLE_SIZE:
                    self.clear()
                self[word] = score = model.score_of(word)
                return score

        return Scores()

    def scores(self, text: str) -> np.ndarray:
        return np.fromiter(map(self.table.__getitem__, WORD.findall(text.lower())), np.float64)

    def expected(self, score: float, words: int) -> float:
        """How many segments of this score or more a clean text of so many words has by chance."""
        return float(self.constant * max(words, 1) * np.exp(-self.decay * score))

    def evidence(self, found: list[tuple[int, int, float]], words: int) -> float:
        """The sum over significant segments of how rare each is; else that of the best one."""
        chance = np.log(self.constant * max(words, 1))
        rare = [self.decay * s - chance for _, _, s in found] or [-chance]
        significant = [x for x in rare if x > -np.log(RARE)]
        return float(min(sum(significant) or max(rare), 50.0))

    def probability(self, evidence: float) -> float:
        if self.curve is None:
            return self.base
        return float(1 / (1 + np.exp(-(self.curve[0] + self.curve[1] * evidence))))


def training_sample(documents: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """``text``, ``toxic`` and ``judge`` (kept from word counts) of at most ``size`` labelled documents.

    The documents with the lowest id hashes are taken, one for each different text.
    """
    chosen = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    texts = documents.select("doc_id", whole_text().alias("text")).join(F.broadcast(chosen), "doc_id")
    texts = texts.groupBy(F.xxhash64("text").alias("same")).agg(F.min(F.struct("doc_id", "toxic", "text")).alias("row"))
    return texts.select("row.text", "row.toxic", (F.pmod("same", F.lit(4)) == 0).alias("judge"))


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean documents of this task each word occurs; the empty word counts all."""
    counts = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
            counts[toxic == 0].update({"", *WORD.findall(text.as_py().lower())})
    both = list(counts[0].keys() | counts[1].keys())
    yield pa.RecordBatch.from_pydict({"key": pa.array(both, pa.string()), **{n: pa.array([c[k] for k in both], pa.int64()) for n, c in zip(("toxic", "clean"), counts)}})


def count_keys(sample: DataFrame) -> DataFrame:
    """``key``, ``toxic`` and ``clean`` of all words and beginnings found often enough.

    Each word adds 1 to its beginnings, divided like its documents.
    """
    counted = sample.select("text", "toxic").mapInArrow(count_words, "key string, toxic bigint, clean bigint")
    words = counted.groupBy("key").agg(F.sum("toxic").cast("double").alias("toxic"), F.sum("clean").cast("double").alias("clean"))
    starts = F.filter(F.array(*(F.when(F.length("key") > n, F.concat(F.substring("key", 1, n), F.lit("*"))) for n in STEMS)), lambda k: k.isNotNull())
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    stems = words.select(F.explode(starts).alias("key"), share.alias("share")).groupBy("key")
    stems = stems.agg(F.sum("share").alias("toxic"), F.sum(1 - F.col("share")).alias("clean"))
    return words.unionByName(stems).where((F.col("key") == "") | (F.col("toxic") + F.col("clean") >= LEAST_DOCUMENTS - 0.5))


def log_odds(counts: dict[str, tuple[float, float]]) -> dict[str, float]:
    """Smoothed log-odds of every key against the overall share of toxic documents (key "")."""
    toxic, clean = counts.pop("")
    base = toxic / (toxic + clean)
    shares: dict[str, float] = {}
    for key in sorted(counts, key=lambda k: (not k.endswith("*"), len(k))):
        t, c = counts[key]
        parents = keys(key.rstrip("*"))[:-1]
        prior = next((shares[p] for p in reversed(parents) if p in shares), base)
        shares[key] = (t + PRIOR * prior) / (t + c + PRIOR)
    logit = lambda p: float(np.log(p / (1 - p)))
    return {k: logit(s) - logit(base) for k, s in shares.items()}


def fit_curve(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic curve, by Newton's method with a light pull towards zero."""
    x = np.column_stack([np.ones_like(evidence), evidence])
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - p) - 0.01 * weights
        bend = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(weights[0]), float(max(weights[1], 0.0))


def train(documents: DataFrame, labels: DataFrame, size: int = 20_000) -> ToxicityModel:
    """A model from at most ``size`` of the labelled documents (``labels``: ``doc_id``, ``toxic``).

    Only words in at least ``LEAST_DOCUMENTS`` of them, and beginnings of as many words, get log-odds
    of their own.  Without
    both toxic and clean documents every text gets the share of toxic ones, 0 if there are none.
    """
    sample = training_sample(documents, labels, size)
    counted = count_keys(sample.where("not judge")).toPandas()
    counts = dict(zip(counted["key"], zip(counted["toxic"].tolist(), counted["clean"].tolist())))
    toxic, clean = counts.get("", (0, 0))
    if not toxic or not clean:
        return ToxicityModel({}, toxic / max(toxic + clean, 1))
    model = ToxicityModel(log_odds(counts), toxic / (toxic + clean))
    grid = np.linspace(0.2, 3.0, 29)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, label in zip(batch["text"], batch["toxic"].to_pylist()):
                scores = model.scores(text.as_py())
                found = [s for _, _, s in segments(scores)]
                rows.append((label, len(scores), found, [float(np.exp(g * scores).sum()) for g in grid]))
            types = (pa.int64(), pa.int64(), pa.list_(pa.float64()), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, types)], ["toxic", "words", "found", "sums"])

    judged = sample.where("judge").mapInArrow(judge, "toxic bigint, words bigint, found array<double>, sums array<double>").toPandas()
    plain = judged[(judged["toxic"] == 0) & (judged["words"] > 0)]
    if len(plain):
        # lambda: where the mean of exp(lambda * score) over clean words crosses 1.
        means = np.stack(plain["sums"].to_numpy()).sum(axis=0) / plain["words"].sum()
        model.decay = float(grid[np.argmax(means >= 1)] if (means >= 1).any() else grid[-1])
        # K: from the mean of the best scores, which is (log(K n) + Euler's constant) / lambda.
        best = np.array([max(f, default=0.0) for f in plain["found"]])
        model.constant = float(np.exp(np.mean(model.decay * best - np.log(plain["words"])) - np.euler_gamma))
    evidence = [model.evidence([(0, 0, s) for s in f], n) for f, n in zip(judged["found"], judged["words"])]
    if judged["toxic"].nunique() > 1:
        model.curve = fit_curve(np.array(evidence), (judged["toxic"] != 0).to_numpy(float))
    return model


def score_text(model: ToxicityModel, text: str) -> dict:
    """The probability that a text is toxic, and its significant passages as character ranges."""
    scores = model.scores(text)
    found = segments(scores)
    passages = [(a, b, s, e) for a, b, s in found if (e := model.expected(s, len(scores))) < RARE]
    if passages:
        # Lower-casing can lengthen a text, so ranges come from the words of the text itself.
        words = [m.span() for m in WORD.finditer(text)]
        passages = [(words[min(a, len(words) - 1)][0], words[min(b, len(words)) - 1][1], s, e) for a, b, s, e in passages]
    names = ("start", "end", "score", "expected")
    return {
        "score": model.probability(model.evidence(found, len(scores))),
        "passages": [dict(zip(names, p)) for p in passages],
    }


def with_toxicity(documents: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """``documents`` with a struct column ``name`` (replaced if there): ``score`` from 0 to 1 and the
    significant ``passages`` (character range, log-odds, times expected by chance).

    Only the text counts.  A null text is empty; an empty text has the score of no evidence.
    """

    passage = pa.struct({"start": pa.int32(), "end": pa.int32(), "score": pa.float64(), "expected": pa.float64()})
    result = pa.struct({"score": pa.float64(), "passages": pa.list_(passage)})

    @F.arrow_udf(RESULT)
    def judged(texts: pa.Array) -> pa.Array:
        return pa.array([score_text(model, t.as_py()) for t in texts], result)

    return documents.withColumn(name, judged(whole_text()))
