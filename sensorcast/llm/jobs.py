"""The corpus operators applied to a data folder.

Each function takes ``(spark, data_dir)`` and returns a DataFrame over the whole table.
Texts, ids and payloads are returned as digests, so results of two runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.llm import bpe, fingerprints, jaccard, langid, lines, mix, neighbours, phrases, quality, shards, token_files, warc
from sensorcast.llm.common import read_table


def tokenised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again; digests of ids and decoded text."""
    coded = read_table(spark, data_dir, "documents").select("doc_id", bpe.bpe_round_trip("text").alias("coded"))
    return coded.select("doc_id", "coded.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """16 shards of near equal bytes."""
    placed = shards.assign_shards(read_table(spark, data_dir, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read these back."""
    records = warc.read_archives(warc.write_archives(read_table(spark, data_dir, "pages")))
    return records.select(F.col("page_id").cast("long"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document gives to a mix of 1.5 times the corpus, by source weights 5, 2, 1."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    planned = mix.plan_mix(documents)
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    judged = quality.judge_quality(read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source"))
    return judged.select("doc_id", "measures.*", "base_failed", "kept")


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all documents to compressed files and read these back."""
    files = token_files.write_token_files(read_table(spark, data_dir, "documents"))
    read = token_files.read_token_files(files)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def identified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of those that have one."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = langid.learn_languages(documents.filter(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), langid.identify_language(documents, model).alias("found")).select("doc_id", "held_out", "found.*")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = neighbours.usable_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    queries = vectors.filter(F.col("key") % 20 == 0)
    return neighbours.nearest(vectors, queries, neighbours.fit_index(vectors))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their 4-word sequences."""
    return jaccard.near_duplicate_groups(read_table(spark, data_dir, "documents"), width=4, percent=85)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines, exact or similar, that stand elsewhere before."""
    return lines.drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def similar_fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash over 3-word sequences differs in two bits or fewer."""
    found = fingerprints.similar_fingerprint_groups(read_table(spark, data_dir, "documents"), width=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def mined_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best phrases of two or three words in each language."""
    return phrases.mine_phrases(read_table(spark, data_dir, "documents"))
