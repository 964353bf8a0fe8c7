"""The corpus jobs over a folder of input tables, one function each: ``(spark, data_dir) -> DataFrame``.

Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.centroid_clusters import cluster_vectors
from cinelake.llm.contamination import find_test_passages
from cinelake.llm.credentials import KINDS, find_secrets
from cinelake.llm.encode import tokenizer_file
from cinelake.llm.language_model import score_texts
from cinelake.llm.lexicon import encode_documents
from cinelake.llm.licenses import detect_licenses
from cinelake.llm.near_duplicates import near_duplicates
from cinelake.llm.near_vectors import near_vectors
from cinelake.llm.packing import pack_documents
from cinelake.llm.quality import judge_quality
from cinelake.llm.target_sampling import resample
from cinelake.llm.token_files import read_token_file, write_token_file
from cinelake.session import run_folder
from cinelake.sources.tables import read_table


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token file and list what it holds: every document's place, length and checksum."""
    path = run_folder(spark, "token-file") + "/tokens"
    write_token_file(read_table(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_token_file(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents and mark the one of each group to keep."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of related texts: one row per piece."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents through a lexicon of their frequent words, decode them again, and list both checksums."""
    encoded = encode_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by limits that fit its language and source."""
    return judge_quality(read_table(spark, data_dir, "documents"))


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors of the same label and mark the one of each group to keep."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the credentials in every document."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    known = [kind for kind in KINDS if kind != "entropy"]
    return found.select("doc_id", *[of(kind).alias(f"n_{kind}") for kind in known],
                        F.sha2(places(F.filter("secrets", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
                        places(F.col("secrets")).alias("spans"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on six sevenths of them; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = score_texts(read_table(spark, data_dir, "documents").withColumn("train", ~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licences that every document names."""
    return detect_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark the documents that hold passages of ten or more words from the benchmark's texts."""
    found = find_test_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.sort_array(F.col("items").cast("array<string>")), ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all vectors around 40 centroids; each row names its centroid by a checksum."""
    found = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents, favouring those whose words are like the benchmark's."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
