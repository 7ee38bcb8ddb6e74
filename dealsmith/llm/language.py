"""Language identification by Bayesian fusion of evidence.

Four kinds of evidence are combined for every document:

- its text, as the likelihood of its letter triples under each language;
- the language its markup declares, by how often that declaration goes with each language;
- the suffix of its address, and its host, by the languages found there before.

The last two form a hierarchy: the share of a language at a host leans on its share at the suffix,
which leans on that of the whole corpus, the more the fewer documents there are.  These counts come
from grouped aggregation over all documents.  A further class, ``und``, stands for letters in no
language's order, and takes in noise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealsmith.config import work_dir
from dealsmith.llm.common import whole_text

UNKNOWN = "und"
CELLS = 1 << 16
SPACE = 32
# Neighbouring triples overlap, so each one counts as a third of an independent observation.
WEIGHT = 1 / 3
PRIOR_DOCUMENTS = 20.0
# A model has at most this many languages, those with the most documents; each takes 256 kB.
MOST_LANGUAGES = 256
EVEN = 0.01


def letters(text: str) -> np.ndarray:
    """Lower-cased code points, with everything that ASCII has beside letters as single spaces."""
    codes = np.frombuffer(f" {text} ".lower().encode("utf-32-le", "replace"), np.uint32)
    codes = np.where((codes < 128) & ((codes < 97) | (codes > 122)), np.uint32(SPACE), codes)
    space = codes == SPACE
    return codes[~(space & np.concatenate([[False], space[:-1]]))]


def triples(codes: np.ndarray) -> np.ndarray:
    """The table cell of every three letters in a row."""
    c = codes.astype(np.uint64)
    mixed = (c[:-2] * np.uint64(0x9E3779B1) + c[1:-1] * np.uint64(0x85EBCA77) + c[2:] * np.uint64(0xC2B2AE3D)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(48)).astype(np.int64)


@dataclass
class TextModel:
    """Log-probabilities of letter triples under every language; the last column is ``und``."""

    languages: list[str]
    table: np.ndarray

    def likelihoods(self, text: str) -> list[float]:
        """The weighted log-likelihood of a text under each language; zeros without any letters."""
        total = np.zeros(len(self.languages))
        codes = letters(text)
        if len(codes) > 2:
            cells = triples(codes)
            for i in range(0, len(cells), 1 << 16):
                total += self.table[cells[i : i + (1 << 16)]].sum(axis=0, dtype=np.float64)
        return (total * WEIGHT).tolist()


def count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language of this task how often each triple and, as ``und``, each shuffled triple occurs."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch["text"], batch["lang"].to_pylist()):
            codes = letters(text.as_py())
            if len(codes) > 2:
                shuffled = np.random.default_rng(len(codes)).permutation(codes)
                for name, cells in ((lang, triples(codes)), (UNKNOWN, triples(shuffled))):
                    counts[name] = counts.get(name, 0) + np.bincount(cells, minlength=CELLS)
    for lang, found in counts.items():
        cells = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(cells)), "cell": cells, "n": found[cells]})


def main_language(tag: Column) -> Column:
    """The language that a tag such as ``en-GB`` or ``en_us`` is a regional form of."""
    return F.regexp_extract(F.lower(F.btrim(tag)), "^[^-_]*", 0)


def train(documents: DataFrame, text: str = "text", declared: str = "lang", size: int = 2_000) -> TextModel:
    """Letter statistics from at most ``size`` documents of every declared language, by lowest hash.

    Declarations may be wrong now and then.  Regional forms belong to their language, and a language is
    known however rare it is, as long as no more than ``MOST_LANGUAGES`` are declared.
    """
    usable = documents.where((main_language(F.col(declared)) != "") & (F.length(whole_text(text)) > 0))
    named = usable.select(main_language(F.col(declared)).alias("lang"), F.xxhash64(text).alias("order"), F.col(text).alias("text"))
    # The cut-offs are found on hashes alone, so that no text is sorted.
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("order"))
    lowest = named.select("lang", "order").distinct().withColumn("rank", rank).where(F.col("rank") <= size)
    last = lowest.groupBy("lang").agg(F.max("order").alias("last"), F.count("*").alias("n"))
    last = last.orderBy(F.desc("n"), "lang").limit(MOST_LANGUAGES).drop("n")
    sample = named.join(F.broadcast(last), "lang").where("order <= last").dropDuplicates(["lang", "order"])
    counted = sample.select("lang", "text").mapInArrow(count_triples, "lang string, cell bigint, n bigint")
    found = counted.groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(set(found["lang"]) - {UNKNOWN})
    table = np.zeros((CELLS, len(names) + 1))
    for i, name in enumerate([*names, UNKNOWN]):
        rows = found[found["lang"] == name]
        table[rows["cell"], i] = rows["n"]
    # A small even share keeps unseen triples possible, and equally so under every language.
    table = (1 - EVEN) * table / np.maximum(table.sum(axis=0), 1) + EVEN / CELLS
    return TextModel([*names, UNKNOWN], np.log(table).astype(np.float32))


def text_evidence(text: Column, model: TextModel) -> Column:
    @F.pandas_udf("array<double>")
    def likelihoods(texts: pd.Series) -> pd.Series:
        return pd.Series([model.likelihoods(t) for t in texts], dtype=object)

    return likelihoods(text)


def best(scores: Column) -> Column:
    """The position (from 0) of the highest score, the first one on a tie."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def host_of(address: Column) -> Column:
    """The host of an address without its ``www.``, or the address itself if it is a bare name."""
    return F.lower(F.regexp_extract(address, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/@]*@)?(?:www\.)?([^/:?#]*)", 1))


def shares(counts: DataFrame, by: list[str], n: int, prior: Column) -> DataFrame:
    """Smoothed shares of ``n`` languages for every group of ``by``, leaning on ``prior``."""
    found = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.coalesce(F.col("found")[i], F.lit(0)))
    total = F.aggregate(found, F.lit(0).cast("bigint"), lambda a, x: a + x)
    smoothed = F.zip_with(found, prior, lambda x, p: (x + PRIOR_DOCUMENTS * p) / (total + PRIOR_DOCUMENTS))
    return counts.select(*by, smoothed.alias("share"))


def measured(df: DataFrame) -> DataFrame:
    """The rows written to the shared folder and read again, so that joins know their true size."""
    path = work_dir(df.sparkSession, "languages")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_language(
    documents: DataFrame,
    model: TextModel,
    text: str = "text",
    declared: str | None = "lang",
    address: str | None = "source",
    name: str = "identified",
) -> DataFrame:
    """``documents`` with a struct column ``name``: the ``language`` and its probability ``confidence``.

    ``declared`` and ``address`` name the columns with the declared language and the address or
    host; None leaves that evidence out, and so does a null in a row.  Texts without letters rest on
    the other evidence alone.  ``und`` means that the letters fit no language.
    """
    n = len(model.languages)
    kept = [c for c in documents.columns if c.lower() != name.lower()]
    said = main_language(F.coalesce(F.col(declared), F.lit(""))) if declared else F.lit("")
    host = host_of(F.coalesce(F.col(address), F.lit(""))) if address else F.lit("")
    rows = documents.select(
        *kept, text_evidence(whole_text(text), model).alias("__text"), said.alias("__said"), host.alias("__host")
    )
    suffix = F.regexp_extract("__host", r"\.([^.]+)$", 1).alias("__suffix")
    # Grouped counts of what the text alone says; a hot host is summed up before it is sent.
    seen = rows.groupBy("__said", "__host", suffix, best(F.col("__text")).alias("lang")).agg(F.count("*").alias("n"))
    seen = measured(seen)

    def counts(*by: str) -> DataFrame:
        sums = [F.sum(F.when(F.col("lang") == i, F.col("n")).otherwise(0)) for i in range(n)]
        return seen.groupBy(*by).agg(F.array(*sums).alias("found"))

    def even(share: list[float]) -> Column:
        return F.lit(share).cast("array<double>")

    overall = even(shares(counts(), [], n, even([1 / n] * n)).first()[0])
    by_suffix = shares(counts("__suffix"), ["__suffix"], n, overall).withColumnRenamed("share", "near")
    by_host = shares(counts("__host", "__suffix").join(by_suffix, "__suffix"), ["__host"], n, F.col("near"))
    # How often each language goes with a declaration, over how often it occurs.
    by_said = shares(counts("__said"), ["__said"], n, overall)
    ratio = F.zip_with("share", overall, lambda s, a: F.when(F.col("__said") == "", 0.0).otherwise(F.log(s / a)))
    by_said = measured(by_said.select("__said", ratio.alias("__declared")))
    by_host = measured(by_host.select("__host", F.transform("share", lambda p: F.log(p)).alias("__prior")))
    joined = rows.join(by_said, "__said", "left").join(by_host, "__host", "left")
    add = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    joined = joined.withColumn("__score", add(add(F.col("__text"), F.col("__declared")), F.col("__prior")))
    top = F.array_max("__score")
    confidence = 1 / F.aggregate("__score", F.lit(0.0), lambda a, x: a + F.exp(x - top))
    language = F.element_at(F.lit(model.languages).cast("array<string>"), best(F.col("__score")) + 1)
    return joined.select(*kept, F.struct(language.alias("language"), confidence.alias("confidence")).alias(name))


def accepted(identified: Column, least: float = 0.5) -> Column:
    """Whether an identified language is certain enough to keep the document: not ``und``, and more
    likely than all others together."""
    return (identified["language"] != UNKNOWN) & (identified["confidence"] >= least)
