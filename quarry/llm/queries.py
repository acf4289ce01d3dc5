"""The operators applied to whole tables of a folder, with the settings meant for production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    language,
    line_quality,
    mixing,
    near_vectors,
    packing,
    quality_rules,
    ranked_search,
    sharding,
    similar_texts,
    training_order,
    warc,
    whitening,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in a mixture of all sources, weighted by the square root of their sizes."""
    docs = table(spark, folder, "documents").select("doc_id", "source")
    return mixing.mixed_sources(docs)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document among texts that share most of their shingles."""
    return similar_texts.similar_texts(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document from the labels of other documents."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labelled = line_quality.labelled_documents(docs, table(spark, folder, "labels"))
    scored = line_quality.line_quality(docs, line_quality.fit_line_field(labelled))
    return scored.select(
        "doc_id", line_quality.third().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules measure and decide for every document."""
    return quality_rules.quality_verdicts(table(spark, folder, "documents"), table(spark, folder, "labels"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in training sequences of 2,048 tokens."""
    return packing.packed_documents(table(spark, folder, "documents"), with_ids=False).drop("ids")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from other documents."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    profiles = language.fit_profiles(docs.where(~line_quality.third() & F.col("lang").isNotNull()))
    found = language.languages(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", line_quality.third().alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Captures of all pages, written to a web archive and read back, in the order of their history."""
    captures = warc.archived(table(spark, folder, "pages"))
    return captures.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at"
    )


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All token sequences of the corpus in training order, as read back from their shards."""
    return training_order.training_order(table(spark, folder, "documents")).drop("ids")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every vector among vectors of its label."""
    return near_vectors.near_vectors(table(spark, folder, "embeddings"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in 40 shards of near-equal bytes; equal texts share a shard."""
    sizes = sharding.text_sizes(table(spark, folder, "documents"))
    return sharding.sharded(sizes, ["key_a", "key_b"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates of every vector along the 16 leading components, scaled to equal variance."""
    return whitening.whitened(table(spark, folder, "embeddings"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return ranked_search.ranked_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
