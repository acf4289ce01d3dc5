"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of input tables) and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents. All stages but the last return the
columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import language, line_quality, mixing, packing, quality_rules, similar_texts
from quarry.llm.queries import table
from quarry.llm.stored import stored

SURE = 0.8


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, whose cutoffs come from the folder's labels."""
    return quality_rules.passing(docs, table(spark, folder, "labels"))


def keep_recognised(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a known language, without those that are surely in another one than they are filed under."""
    known = docs.where(~line_quality.third() & F.col("lang").isNotNull())
    # other columns may have the names of those that are added here
    own = {name: name if name == "text" else f"own_{i}" for i, name in enumerate(docs.columns)}
    rows = docs.select(*[F.col(f"`{name}`").alias(inner) for name, inner in own.items()])
    found = language.languages(rows, language.fit_profiles(known))
    misfiled = F.coalesce((F.col(own["lang"]) != F.col("lang_pred")) & (F.col("score") >= SURE), F.lit(False))
    return found.where((F.col("lang_pred") != language.UNKNOWN) & ~misfiled).select(*[F.col(inner).alias(name) for name, inner in own.items()])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return similar_texts.one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, in an order in which every stretch has the sources' target weights."""
    return mixing.in_mixed_order(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents as pieces of training sequences, with their token ids, in the order of the stored mixture."""
    return packing.packed_documents(mixing.in_written_order(docs))


STAGES = [
    ("quality rules", keep_good),
    ("language", keep_recognised),
    ("near duplicates", keep_one_of_each),
    ("source mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
