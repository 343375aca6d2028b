"""The operators applied to whole tables: each function takes (spark, base_dir) and returns a report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelstream.llm import (
    archives,
    embedding_dups,
    language_id,
    licence_scan,
    main_text,
    mixing,
    packing,
    personal_data,
    quality_rules,
    simhash,
    vector_codes,
    vector_search,
    whitening,
)
from keelstream.session import work_path


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def _held_out() -> Column:
    """A third of the documents, by a checksum of their id, that no language model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def predict_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from those that aren't held out."""
    docs = _table(spark, base_dir, "documents")
    model = language_id.train_language_model(docs.where(~_held_out()))
    return language_id.identify_language(docs.select("doc_id", _held_out().alias("held_out"), "text"), model, keep=["doc_id", "held_out"])


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of all vectors with cosine 0.95 or more."""
    return embedding_dups.near_duplicate_vectors(_table(spark, base_dir, "embeddings"))


def licences_in_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known licences and notices in every document."""
    return licence_scan.scan_licences(_table(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, base_dir, "documents"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much a mix by source weights takes of every document."""
    return mixing.mix_sources(_table(spark, base_dir, "documents"))


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    found = personal_data.find_personal_data(_table(spark, base_dir, "documents"))
    kinds = F.array(*[F.lit(k) for k in personal_data.KINDS])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == personal_data.KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS[:4]), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page, then read the archives back."""
    folder = work_path(spark, "archives", unique=True)
    index = archives.write_archives(_table(spark, base_dir, "pages"), folder)
    return archives.read_archives(index, folder).withColumnRenamed("key", "page_id")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    return simhash.simhash_groups(_table(spark, base_dir, "documents"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors for every twentieth one."""
    rows = _table(spark, base_dir, "embeddings")
    return vector_search.nearest_neighbours(rows, rows.where("vec_id % 20 = 0"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = _table(spark, base_dir, "pages")
    return main_text.extract_main_text(pages, main_text.train_page_weights(pages), keep=["page_id", "url"])


def quality_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures of every document and whether to keep it, by cutoffs that labelled documents prove for its language."""
    return quality_rules.apply_quality_rules(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector along the four directions in which vectors vary most."""
    return whitening.whiten(_table(spark, base_dir, "embeddings"))


def compressed_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code and error of every vector, in 16 parts of 64 entries."""
    return vector_codes.compress_vectors(_table(spark, base_dir, "embeddings"))
