"""Raw documents to packed training sequences, in five stages that each write their result.

Every stage takes (spark, docs, base_dir), with ``docs`` what the stage before it kept, and all but the last
return the columns of ``documents``. ``run`` applies them to the ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelstream.llm import language_id, mixing, packing, personal_data, simhash
from keelstream.session import work_path


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and those without any letter. A null ``lang`` becomes the predicted one."""
    model = language_id.train_language_model(docs)
    known = language_id.identify_language(docs, model).where(F.col("lang_pred") != language_id.UNDETERMINED)
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id, and one of its rows."""
    groups = simhash.simhash_groups(docs)
    gone = groups.where("doc_id <> component_id").select("doc_id").distinct()
    repeated = groups.groupBy("doc_id").count().where("count > 1").select("doc_id", F.lit(True).alias("_repeated"))
    kept = docs.join(gone, "doc_id", "left_anti").join(repeated, "doc_id", "left")
    once = kept.where("_repeated").drop("_repeated").dropDuplicates(["doc_id"])
    return kept.where("_repeated is null").drop("_repeated").unionByName(once).select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data by its kind. ``n_chars`` follows the text."""
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed_by_source(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat and drop documents so that sources meet their target shares of all words."""
    return mixing.mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Every document's place in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("personal data", without_personal_data),
    ("source mix", mixed_by_source),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over ``<base_dir>/documents.parquet``; each result is written below the shared checkpoint folder."""
    docs = spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")
    folder = work_path(spark, "pipeline", unique=True)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
