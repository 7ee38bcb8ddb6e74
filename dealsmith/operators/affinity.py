"""User-category affinity from interactions: scores, tallies, indexes and audits.

The affinity level of a user for a category starts at 0 and only rises: any used interaction
gives 0.1, a favourite 0.5, and a purchase after a favourite 1.0.  Because the level is
monotonic, the level after any event is decided by two facts about the pair's history up to it:
the first favourite and whether a purchase followed it.  Scores are therefore plain aggregates
(min/max per pair) rather than ordered walks, which Spark combines map-side however hot a user
or category is.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealsmith.config import checkpoint_root
from dealsmith.operators.versions import number_rows

ACTIONS = ("view", "favourite", "purchase")
PAIR = ["user_name", "category"]
# Tally grains, finest first: each is a UTC-aligned unit of ``date_trunc``.
GRAINS = ("minute", "hour")

# The base-2 logarithm of the number of buckets in a distinct-count sketch.
SKETCH_SIZE = 18

# Levels in tenths, so sums stay exact: 0.1, 0.5 and 1.0.
LEVEL_ANY, LEVEL_FAVOURITE, LEVEL_PURCHASE = 1, 5, 10


def used_interactions(interactions: DataFrame) -> DataFrame:
    """Interactions with a category and an exact known action; copies of an event_id once."""
    return (
        interactions.where(F.col("category").isNotNull() & F.col("action").isin(*ACTIONS))
        .dropDuplicates(["event_id"])
    )


def event_key() -> Column:
    """The order of events within a pair: time, then event id."""
    return F.struct(F.col("ts").alias("ts"), F.col("event_id").alias("event_id"))


def _pair_marks(events: DataFrame, keys: list[str]) -> DataFrame:
    return events.groupBy(*keys).agg(
        F.min(F.when(F.col("action") == "favourite", event_key())).alias("first_favourite"),
        F.max(F.when(F.col("action") == "purchase", event_key())).alias("last_purchase"),
        F.count(F.lit(1)).alias("events"),
    )


def score_from_marks(first_favourite: Column, last_purchase: Column) -> Column:
    """The final level in tenths from a pair's first favourite and last purchase."""
    return (
        F.when(first_favourite.isNotNull() & (last_purchase > first_favourite), F.lit(LEVEL_PURCHASE))
        .when(first_favourite.isNotNull(), F.lit(LEVEL_FAVOURITE))
        .otherwise(F.lit(LEVEL_ANY))
    )


def affinity_scores(interactions: DataFrame, deduplicate: bool = False) -> DataFrame:
    """One row per (user, category) with any used event: its final affinity level.

    Copies of an event share its user, category, action and time, and the score uses only the
    first favourite and the last purchase, so repeated rows cannot change it; no shuffle on
    event_id is needed unless ``deduplicate`` asks for one.
    """
    events = (
        used_interactions(interactions)
        if deduplicate
        else interactions.where(F.col("category").isNotNull() & F.col("action").isin(*ACTIONS))
    )
    marks = _pair_marks(events, PAIR)
    return marks.select(
        *PAIR, (score_from_marks(F.col("first_favourite"), F.col("last_purchase")) / F.lit(10.0)).alias("score")
    )


def affinity_tally(interactions: DataFrame, grains: tuple[str, ...] = GRAINS) -> DataFrame:
    """Interactions and total affinity per category and window, by minute and by hour.

    A user's level in a window is the level after their last event in it, history before the
    window included; it is 1.0 once the pair's first purchase after its first favourite has
    happened, 0.5 once the first favourite has, else 0.1.  Events are aggregated once per
    (pair, finest window); coarser windows roll those rows up, and a single join attaches the
    per-pair marks.  Only aggregates are shuffled after the de-duplication.
    """
    events = used_interactions(interactions).select("event_id", *PAIR, "action", "ts")
    # Copies of an event cannot change a first or last time, so the marks need no de-duplication.
    raw = interactions.where(F.col("category").isNotNull())
    firsts = raw.where(F.col("action") == "favourite").groupBy(*PAIR).agg(
        F.min(event_key()).alias("first_favourite")
    )
    purchases = raw.where(F.col("action") == "purchase").join(firsts, PAIR, "inner")
    promoted = (
        purchases.where(event_key() > F.col("first_favourite"))
        .groupBy(*PAIR)
        .agg(F.min(event_key()).alias("promoted_at"))
    )
    marks = firsts.join(promoted, PAIR, "left")
    def reached(mark: str) -> Column:
        return F.col(mark).isNotNull() & (F.col(mark) <= F.col("last_event"))

    finest, *coarser = grains
    base = events.groupBy(F.date_trunc(finest, "ts").alias("window_start"), *PAIR).agg(
        F.max(event_key()).alias("last_event"), F.count(F.lit(1)).alias("n")
    )
    windows = base.withColumn("grain", F.lit(finest))
    for grain in coarser:
        rolled = base.groupBy(F.date_trunc(grain, "window_start").alias("window_start"), *PAIR).agg(
            F.max("last_event").alias("last_event"), F.sum("n").alias("n")
        )
        windows = windows.unionByName(rolled.withColumn("grain", F.lit(grain)))
    leveled = windows.join(marks, PAIR, "left").withColumn(
        "level",
        F.when(reached("promoted_at"), F.lit(LEVEL_PURCHASE))
        .when(reached("first_favourite"), F.lit(LEVEL_FAVOURITE))
        .otherwise(F.lit(LEVEL_ANY)),
    )
    return leveled.groupBy("window_start", "grain", "category").agg(
        F.sum("n").cast("bigint").alias("interactions"),
        (F.sum("level") / F.lit(10.0)).alias("affinity"),
    ).select("window_start", "grain", "category", "interactions", "affinity")


def user_category_index(interactions: DataFrame) -> DataFrame:
    """Per user, the sorted distinct categories they interacted with (any action).

    The list is bounded by the size of the taxonomy.
    """
    pairs = interactions.where(F.col("category").isNotNull()).select(*PAIR).distinct()
    return pairs.groupBy("user_name").agg(F.array_sort(F.collect_list("category")).alias("categories"))


def category_user_index(interactions: DataFrame) -> DataFrame:
    """The reverse index, one row per (category, user): cluster it by category when writing.

    A category's users are not bounded, so they are kept as rows rather than one array.
    """
    return interactions.where(F.col("category").isNotNull()).select("category", "user_name").distinct()


def heavy_hitter_categories(interactions: DataFrame, share: float = 0.05) -> DataFrame:
    """Categories holding about ``share`` of all distinct interactions, with estimated counts.

    Each task sums up its events in one sketch per category, which counts copies of an event once;
    only the sketches are shuffled.  Their standard error is 0.2% of a count.  Categories from one
    percent below the share on are listed, so that none is missed by its error.
    """
    sketch = F.hll_sketch_agg("event_id", F.lit(SKETCH_SIZE))
    counts = (
        interactions.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.hll_sketch_estimate(sketch).cast("bigint").alias("est_count"))
    )
    with_total = counts.withColumn("_total", F.sum("est_count").over(Window.partitionBy()))
    return with_total.where(F.col("est_count") >= F.lit(0.99 * share) * F.col("_total")).select(
        "category", "est_count"
    )


def late_event_audit(interactions: DataFrame, delay_seconds: int = 30) -> DataFrame:
    """Per UTC hour: events, events later than the watermark delay, and the largest lateness."""
    events = interactions.dropDuplicates(["event_id"])
    lateness_us = F.unix_micros("ingested_at") - F.unix_micros("ts")
    return events.groupBy(F.date_trunc("hour", "ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.when(lateness_us > F.lit(delay_seconds * 1_000_000), 1).otherwise(0)).cast("bigint").alias("late"),
        F.greatest(F.max(F.floor(lateness_us / F.lit(1_000_000))), F.lit(0))
        .cast("bigint")
        .alias("max_lateness_seconds"),
    )


def dense_ids(df: DataFrame, column: str, id_col: str) -> DataFrame:
    """Give each distinct value of ``column`` a dense integer id (0, 1, ...), on the JVM."""
    numbered = number_rows(df.select(column).distinct(), [column], id_col)
    return numbered.withColumn(id_col, F.col(id_col) - F.lit(1))


def category_recommendations(
    interactions: DataFrame, k: int = 5, rank: int = 8, seed: int = 7, users: DataFrame | None = None
) -> DataFrame:
    """Categories each user has not engaged with yet, from implicit-feedback ALS on affinity.

    The model is trained on the affinity scores; recommendations exclude every category the user
    already has a score for.  ``users`` (``user_name``) limits who gets any.  Output: user_name, rank,
    category, score.
    """
    from pyspark.ml.recommendation import ALS

    checkpoint_root(interactions.sparkSession)
    # Scores and their indexed form feed several jobs (ids, training, exclusion); checkpointing
    # them to the shared folder computes each once and cuts the lineage.
    scores = affinity_scores(interactions).checkpoint()
    user_ids = dense_ids(scores, "user_name", "u")
    cat_ids = dense_ids(scores, "category", "c")
    indexed = (
        scores.join(user_ids, "user_name")
        .join(cat_ids, "category")
        .select("u", "c", "score")
        .checkpoint()
    )
    als = ALS(
        userCol="u", itemCol="c", ratingCol="score", implicitPrefs=True, rank=rank,
        maxIter=10, regParam=0.05, seed=seed, coldStartStrategy="drop",
    )
    model = als.fit(indexed)
    # A user's best categories, k more than anyone is engaged with, always hold k fresh ones if there
    # are so many.  The engaged ones leave the user's own list before it becomes rows.
    engaged = indexed.groupBy("u").agg(F.collect_list("c").alias("engaged"))
    depth = k + (engaged.agg(F.max(F.size("engaged"))).first()[0] or 0)
    asked = user_ids.join(users, "user_name", "left_semi") if users is not None else user_ids
    best = model.recommendForUserSubset(asked.select("u"), depth).join(engaged, "u")
    fresh = F.filter("recommendations", lambda r: ~F.array_contains("engaged", r["c"]))
    ordered = F.sort_array(F.transform(fresh, lambda r: F.struct((-r["rating"]).alias("cost"), r["c"].alias("c"))))
    return (
        best.select("u", F.posexplode(F.slice(ordered, 1, k)).alias("pos", "r"))
        .select("u", (F.col("pos") + 1).alias("rank"), "r.c", (-F.col("r.cost")).alias("score"))
        .join(user_ids, "u")
        .join(cat_ids, "c")
        .select("user_name", "rank", "category", "score")
    )


def recommendation_backtest(interactions: DataFrame, cut: datetime, k: int = 5) -> DataFrame:
    """How many users take up a category that was recommended to them from their history alone.

    Events before ``cut`` are history.  Users who later turn to a category new to them test two models:
    the collaborative one, and one that names the categories with the most users.  Output: model,
    users, hits, hit_rate (null without users).
    """
    checkpoint_root(interactions.sparkSession)
    used = interactions.where(F.col("category").isNotNull() & F.col("action").isin(*ACTIONS))
    before = F.col("ts") < F.lit(cut)
    pairs = used.groupBy(*PAIR).agg(F.max(before).alias("known"))
    known = F.collect_list(F.when(F.col("known"), F.col("category")))
    new = F.collect_list(F.when(~F.col("known"), F.col("category")))
    per_user = pairs.groupBy("user_name").agg(known.alias("known"), new.alias("new"))
    tests = per_user.where((F.size("known") > 0) & (F.size("new") > 0)).checkpoint()
    users = tests.count()

    # One list of all categories, whose number the taxonomy bounds.
    sizes = pairs.where("known").groupBy("category").agg((-F.count(F.lit(1))).alias("cost"))
    ranking = sizes.agg(F.sort_array(F.collect_list(F.struct("cost", "category"))).alias("ranking"))
    popular = F.filter(F.col("ranking.category"), lambda c: ~F.array_contains("known", c))
    hit = F.arrays_overlap(F.slice(popular, 1, k), "new")
    results = [tests.withColumn("ranking", ranking.scalar()).agg(F.count_if(hit).alias("hits"))]
    if users:
        advice = category_recommendations(used.where(before), k, users=tests)
        taken = advice.join(tests.select("user_name", F.explode("new").alias("category")), PAIR, "left_semi")
        results.append(taken.select("user_name").distinct().agg(F.count(F.lit(1)).alias("hits")))
    else:
        results.append(results[0])
    rows = [r.withColumn("model", F.lit(m)) for m, r in zip(("popular", "collaborative"), results)]
    total = F.lit(users).cast("bigint")
    return rows[0].unionByName(rows[1]).select(
        "model", total.alias("users"), "hits", F.when(total > 0, F.col("hits") / total).alias("hit_rate")
    )
