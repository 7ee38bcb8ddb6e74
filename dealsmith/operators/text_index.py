"""Free-text search over deals with an index of their words.

The index has one row for each word of a deal, sorted by word, so a search reads only the row groups
of its own words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealsmith.functions.text import strip_html
from dealsmith.operators.versions import top_n_per_partition
from dealsmith.sources.serving import write_clustered

SEARCHES = ("family weekend", "Guided NIGHT session", "crème")
# How much repeats of a word count, and how much long texts are held back.
REPEATS, LENGTH = 1.2, 0.75


def words(text: Column) -> Column:
    """The longest runs of letters and digits of any script, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1))


def write_word_index(deals: DataFrame, path: str) -> None:
    """Write the words of title and description to ``path/words``, and the deals' titles and lengths
    to ``path/deals``.  Every ``id`` has to be there once."""
    text = F.concat(F.coalesce("title", F.lit("")), F.lit(" "), strip_html("description"))
    split = deals.select("id", "title", words(text).alias("words")).withColumn("length", F.size("words"))
    held = split.select("id", "length", F.explode("words").alias("word")).groupBy("id", "length", "word")
    write_clustered(held.agg(F.count(F.lit(1)).alias("times")), f"{path}/words", ["word"], ["id"])
    write_clustered(split.select("id", "title", "length"), f"{path}/deals", ["id"], [])


def search_words(spark: SparkSession, path: str, searches: Sequence[str] = SEARCHES, k: int = 10) -> DataFrame:
    """The ``k`` most relevant deals for each search: ``search``, ``rank``, ``id``, ``title``, ``score``.

    Rare words count more, repeats ever less, and long texts are held back.  Letter case, word order
    and repeated words of a search make no difference.
    """
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    asked = asked.select("search", F.explode(F.array_distinct(words(F.col("search")))).alias("word"))
    wanted = [r["word"] for r in asked.select("word").distinct().collect()]
    deals = spark.read.parquet(f"{path}/deals")
    postings = spark.read.parquet(f"{path}/words").where(F.col("word").isin(wanted))
    totals = deals.agg(F.count(F.lit(1)).alias("deals"), F.avg("length").alias("mean_length"))
    holding = postings.groupBy("word").agg(F.count(F.lit(1)).alias("holding"))
    rarity = F.log(1 + (F.col("deals") - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
    weights = asked.join(holding, "word").crossJoin(totals).withColumn("rarity", rarity)
    spread = 1 - LENGTH + LENGTH * F.col("length") / F.col("mean_length")
    weight = F.col("rarity") * F.col("times") * (1 + REPEATS) / (F.col("times") + REPEATS * spread)
    scored = postings.join(F.broadcast(weights), "word").groupBy("search", "id").agg(F.round(F.sum(weight), 6).alias("score"))
    best = top_n_per_partition(scored, ["search"], [("score", "desc"), ("id", "asc")], k)
    return deals.select("id", "title").join(F.broadcast(best), "id").select("search", "rank", "id", "title", "score")
