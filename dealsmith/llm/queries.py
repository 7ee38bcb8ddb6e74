"""The corpus operators with production settings, over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealsmith.config import work_dir
from dealsmith.llm import (
    language, lexical, packing, passages, pieces, sharding, simhash, token_counts, token_files, top_k, toxicity,
)
from dealsmith.llm.common import read_corpus, tokenizer_file

SHARDS = [f"shard-{i:03d}" for i in range(128)]


def piece_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    coded = pieces.encode_documents(read_corpus(spark, base_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents and the group of near-duplicates each belongs to."""
    return simhash.near_duplicates(read_corpus(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, similar documents side by side."""
    return packing.pack_documents(read_corpus(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of every document."""
    return sharding.shard_documents(read_corpus(spark, base_dir, "documents"), SHARDS)


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts.count_tokens(read_corpus(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best inner products among all embeddings for every twentieth one."""
    return top_k.exact_top_k(read_corpus(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, its probability, and whether the document is kept."""
    documents = read_corpus(spark, base_dir, "documents")
    known = language.with_language(documents, language.train(documents))
    return known.select("doc_id", "identified.*", language.accepted(F.col("identified")).alias("accepted"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of every document, by a model that saw the labels of four documents in five."""
    documents, labels = (read_corpus(spark, base_dir, t) for t in ("documents", "labels"))
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    scored = toxicity.with_toxicity(documents, toxicity.train(documents, labels.where(~held_out)))
    score = F.col("toxicity.score")
    return scored.select("doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share nearly word for word with an earlier one."""
    return passages.document_passages(read_corpus(spark, base_dir, "documents"))


def stored_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents' tokens written to wavelet files and read back: places, numbers and checksums."""
    path = work_dir(spark, "token-files")
    token_files.write_token_files(read_corpus(spark, base_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    stored = token_files.read_token_files(spark, path)
    n_tokens = (F.octet_length("ids") / 4).cast("bigint")
    return stored.select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents that match the words of each benchmark item best."""
    return lexical.ranked_search(read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "benchmark"))
