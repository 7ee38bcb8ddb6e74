"""End-to-end batch jobs: the nightly catalogue, the prototype load, page ingest, search-export
re-cleaning, catalogue upserts and the serving refresh."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealsmith.config import tune, work_dir
from dealsmith.functions.records import decode_to_table
from dealsmith.functions.times import parse_iso
from dealsmith.operators import cleaning, site_search, taxonomy, text_index
from dealsmith.operators.search import PROVIDER_DETAIL_COLUMNS
from dealsmith.operators.search_index import deals_to_write, index_actions
from dealsmith.operators.versions import DEAL_VERSION_ORDER, current_deals, latest_per_key
from dealsmith.schemas import FLAT_DEAL_COLUMNS, NARROW_DEAL_COLUMNS
from dealsmith.sources import files, pages
from dealsmith.sources.bucketed import append_bucketed, read_bucketed, split_by_keys, write_bucketed
from dealsmith.sources.folders import numbered_folders
from dealsmith.sources.serving import write_clustered, write_serving_table
from dealsmith.tables import read_table

log = logging.getLogger(__name__)


def clean_catalogue(records: DataFrame, nodes: DataFrame) -> DataFrame:
    """Records -> current clean catalogue: parent category, latest version, text, defaults.

    The latest version is chosen on the raw values (a null loses every tie-break); stripping
    HTML and filling defaults then run on the winners only, not on every version.
    """
    with_parent = taxonomy.assign_parent_category(records, nodes).withColumn("category", F.col("parent")).drop("parent")
    staged = with_parent.drop("merchant_postal_code").withColumn("updated_ts", parse_iso("updated_at"))
    latest = latest_per_key(staged, ["id"], DEAL_VERSION_ORDER).drop("updated_ts")
    return cleaning.apply_deal_defaults(cleaning.strip_deal_html(latest))


def catalogue_batch_job(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Nightly batch: decode the raw archive, assign parents, strip HTML, apply defaults, keep the
    latest version per deal, then write the catalogue and its serving tables.

    The decoded archive is written once; its ``decoded=false`` folder is the quarantine.
    """
    tune(spark)
    root = out_dir or work_dir(spark, "catalogue")
    decoded = decode_to_table(read_table(spark, base, "archive_lines"), "line", f"{root}/decoded")
    records = decoded.where("decoded").select("record.*")
    catalogue = clean_catalogue(records, read_table(spark, base, "category_nodes"))
    catalogue.write.mode("errorifexists").parquet(f"{root}/deals")
    current = spark.read.parquet(f"{root}/deals")
    site_search.write_search_tables(current, root)
    return current


FOCUS = taxonomy.FOCUS_PARENTS


def latest_merchants(deals: DataFrame) -> DataFrame:
    """One row per merchant id, from its latest deal record."""
    merchants = cleaning.merchant_side(deals, parse_iso("updated_at").alias("updated_ts"))
    latest = latest_per_key(merchants, ["merchant_id"], [("updated_ts", "desc"), ("deal_id", "desc")])
    return latest.drop("updated_ts")


def prototype_load_job(spark: SparkSession, base: str, out_dir: str | None = None, focus: tuple = FOCUS) -> DataFrame:
    """Per focus parent: complete, distinct narrow deals, written one table per parent.

    Also writes the merchant table (one row per merchant id, from its latest record) and logs
    its row count.  Returns the unique deal count per focus parent (0 when none).
    """
    tune(spark)
    root = out_dir or work_dir(spark, "prototype-load")
    flat = read_table(spark, base, "flat_deals")
    edges = taxonomy.restrict_taxonomy(read_table(spark, base, "category_nodes"), focus)
    with_parent = taxonomy.assign_parent_category(flat, edges.withColumnRenamed("parent", "parent_slug"))
    narrow = with_parent.withColumn("category", F.col("parent")).select(*NARROW_DEAL_COLUMNS)
    unique = cleaning.drop_incomplete(narrow).distinct()
    unique.write.mode("errorifexists").partitionBy("category").parquet(f"{root}/deals")
    written = spark.read.schema(unique.schema).parquet(f"{root}/deals")
    latest_merchants(flat).write.mode("errorifexists").parquet(f"{root}/merchants")
    log.info("merchant rows: %d", spark.read.parquet(f"{root}/merchants").count())
    counts = written.groupBy(F.col("category").alias("parent_category")).agg(F.count(F.lit(1)).alias("unique_deals"))
    parents = spark.createDataFrame([(p,) for p in focus], "parent_category string")
    return parents.join(counts, "parent_category", "left").select(
        "parent_category", F.coalesce("unique_deals", F.lit(0)).cast("bigint").alias("unique_deals")
    )


def page_ingest_job(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Landed API pages -> flat 25-column records with blank merchant text, written as JSON lines
    partitioned by category; skipped pages are counted by cause.  Returns the flat records."""
    tune(spark)
    root = out_dir or work_dir(spark, "page-ingest")
    landed = read_table(spark, base, "api_pages")
    for row in pages.page_skips(landed).collect():
        log.info("pages skipped as %s: %d", row["cause"], row["count"])
    flat = pages.flatten_deals(pages.unwrap_api_pages(landed))
    files.write_by_category(flat, f"{root}/deals", mode="errorifexists")
    return flat


def search_export_purify_job(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Re-clean a search export: decode each hit, strip HTML from the two text fields, apply no
    defaults, quarantine undecodable hits (the ``decoded=false`` folder of the decoded table) and
    republish every record as a JSON message."""
    tune(spark)
    root = out_dir or work_dir(spark, "search-purify")
    hits = decode_to_table(read_table(spark, base, "search_hits"), "message", f"{root}/decoded")
    records = hits.where("decoded").select("hit_id", "index_name", "record.*")
    purified = cleaning.strip_deal_html(records).select("hit_id", "index_name", *FLAT_DEAL_COLUMNS)
    purified.write.mode("errorifexists").parquet(f"{root}/records")
    out = spark.read.parquet(f"{root}/records")
    files.publish_json(out, f"{root}/messages")
    return out


CATALOGUE_COLUMNS = ["id", "updated_at", "price", "discount_percentage", "number_sold", "title"]


def merge_catalogue(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Each deal id's latest version over the existing catalogue and a new batch of records.

    Only ids present in the batch are resolved again.  All other rows pass without a shuffle if the
    catalogue lies in buckets of the id, however large the batch is.
    """
    incoming = batch.select(*CATALOGUE_COLUMNS)
    untouched, touched = split_by_keys(existing.select(*CATALOGUE_COLUMNS), incoming, ["id"])
    staged = touched.unionByName(incoming).withColumn("updated_ts", parse_iso("updated_at"))
    merged = latest_per_key(staged, ["id"], DEAL_VERSION_ORDER).drop("updated_ts")
    return untouched.unionByName(merged)


def upsert_catalogue(spark: SparkSession, root: str, batch: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Merge ``batch`` into the catalogue under ``root`` and write it as the next version.

    Versions live in ``root/version=N``, in buckets of the id; the new version is written next to the one being read,
    never over it.  A version that a failed run left incomplete is passed over, so a rerun is safe.
    """
    complete = numbered_folders(spark, root, "version")
    version = max(numbered_folders(spark, root, "version", complete=False), default=-1) + 1
    if existing is None:
        if not complete:
            raise ValueError(f"no catalogue version under {root}")
        existing = read_bucketed(spark, f"{root}/version={complete[-1]}", ["id"])
    write_bucketed(merge_catalogue(existing, batch), f"{root}/version={version}", ["id"])
    return read_bucketed(spark, f"{root}/version={version}", ["id"])


def catalogue_upsert_job(
    spark: SparkSession, existing: DataFrame, batch: DataFrame, root: str | None = None
) -> DataFrame:
    """Upsert a batch of records into a catalogue; returns the merged version with typed times."""
    tune(spark)
    merged = upsert_catalogue(spark, root or work_dir(spark, "catalogue-versions"), batch, existing)
    return merged.select(
        "id", parse_iso("updated_at").alias("updated_at"), "price", "discount_percentage", "number_sold", "title"
    )


def keep_deal_history(spark: SparkSession, base: str, history: str) -> DataFrame:
    """Add the landed deal records to a history in buckets of the deal id; returns all of it.

    The versions of a deal then lie together, and finding the current ones moves no row.  A landing that
    is added twice changes no result, as copies of a version don't count.
    """
    tune(spark)
    return append_bucketed(read_table(spark, base, "flat_deals"), history, ["id"])


def serving_refresh_job(
    spark: SparkSession, base: str, out_dir: str | None = None, history: str | None = None
) -> DataFrame:
    """Refresh every serving table from the current catalogue, computed once and written once,
    then re-read for each view; each view is clustered by its own key.  Merchants come from their
    latest deal, providers with the merchant details of their best seller.  Returns row counts.

    ``history`` names what ``keep_deal_history`` keeps, to be read instead of the landed deals.
    """
    tune(spark)
    root = out_dir or work_dir(spark, "serving")
    flat = read_bucketed(spark, history, ["id"]) if history else read_table(spark, base, "flat_deals")
    nodes = read_table(spark, base, "category_nodes")
    current = taxonomy.assign_parent_category(current_deals(flat), nodes)
    current.write.mode("errorifexists").parquet(f"{root}/current")
    deals = spark.read.parquet(f"{root}/current")
    site_search.write_search_tables(deals, root)
    write_clustered(deals, f"{root}/deals_by_id", ["id"], [], find_by=["merchant_id"])
    write_clustered(latest_merchants(deals), f"{root}/merchants", ["merchant_id"], [])
    best_seller = [("number_sold", "desc"), ("id", "asc")]
    selling = deals.select("provider_name", "parent", "number_sold", "id", *PROVIDER_DETAIL_COLUMNS)
    providers = latest_per_key(selling, ["provider_name", "parent"], best_seller)
    write_serving_table(providers, f"{root}/providers_by_category", "parent", [("number_sold", "desc"), ("provider_name", "asc")])
    counts = []
    for name in ("deals_by_id", "deals_by_discount", "deals_by_price", "merchants", "providers_by_category"):
        size = spark.read.parquet(f"{root}/{name}").agg(F.count(F.lit(1)).alias("row_count"))
        counts.append(size.select(F.lit(name).alias("view_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def crawl_audit_job(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Audit the page crawl per category, and write the list of unreadable pages to fetch again."""
    landed = read_table(spark, base, "api_pages")
    root = out_dir or work_dir(spark, "crawl-audit")
    pages.unreadable_pages(landed).write.mode("errorifexists").parquet(f"{root}/fetch-again")
    return pages.crawl_audit(landed)


def search_index_sync_job(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The actions that bring both search indexes in step with the current deals.

    The deals that are added or replace an entry are written as JSON messages.
    """
    flat = read_table(spark, base, "flat_deals")
    root = out_dir or work_dir(spark, "index-sync")
    hits = decode_to_table(read_table(spark, base, "search_hits"), "message", f"{root}/decoded")
    index_actions(flat, hits).write.mode("errorifexists").parquet(f"{root}/actions")
    actions = spark.read.parquet(f"{root}/actions")
    files.publish_json(deals_to_write(flat, actions), f"{root}/messages")
    return actions.select("action", "hit_id", "id")


def search_pages_job(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The result page of every search the site offers: each category name by discount and by price.

    Writes the serving tables, answers the searches from them, and publishes the pages as JSON lines
    by priority.
    """
    tune(spark)
    root = out_dir or work_dir(spark, "search-pages")
    nodes, labels = (read_table(spark, base, t) for t in ("category_nodes", "category_labels"))
    served = taxonomy.child_slugs(nodes).withColumnRenamed("slug", "sub_category")
    current_deals(read_table(spark, base, "flat_deals")).join(served, "sub_category", "left_semi").write.parquet(f"{root}/current")
    site_search.write_search_tables(spark.read.parquet(f"{root}/current"), root)
    answers = site_search.search_pages(spark, root, nodes, labels)
    answers.write.partitionBy("priority").json(f"{root}/pages")
    return spark.read.schema(answers.schema).json(f"{root}/pages").select(answers.columns)


def text_search_job(
    spark: SparkSession, base: str, searches: tuple[str, ...] = text_index.SEARCHES, out_dir: str | None = None
) -> DataFrame:
    """The most relevant current deals for free-text searches, from a word index that is written first."""
    tune(spark)
    root = out_dir or work_dir(spark, "word-index")
    text_index.write_word_index(current_deals(read_table(spark, base, "flat_deals")), root)
    return text_index.search_words(spark, root, searches)
