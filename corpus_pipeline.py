"""Turn raw documents into packed training sequences.

Each stage gets what the one before it kept, as a table written in the shared
folder: low-quality documents go, one document of each group of near
duplicates stays, credentials are blanked out, and the rest is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.credentials import find_secrets, redact
from cinelake.llm.encode import tokenizer_file
from cinelake.llm.near_duplicates import near_duplicates
from cinelake.llm.packing import pack_documents
from cinelake.llm.quality import judge_quality
from cinelake.session import materialize
from cinelake.sources.tables import read_table


def _without(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """The documents that ``judged`` keeps. The rejected ids are stored, so Spark knows their size and joins accordingly."""
    return docs.join(materialize(judged.filter("not kept").select("doc_id"), "rejected"), "doc_id", "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents out of line with their language and source."""
    return _without(docs, judge_quality(docs))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, texts whose shingle sets are at least 80% alike."""
    return _without(docs, near_duplicates(docs, percent=80))


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark; every document stays."""
    text = redact(F.col("text"), F.col("secrets"))
    kinds = {f.name: f.dataType for f in docs.schema}
    return find_secrets(docs).withColumn("text", text).withColumn("n_chars", F.char_length("text").cast(kinds["n_chars"])).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences, one row per piece with its token ids."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0)


STAGES = [("quality", keep_good), ("near_duplicates", keep_distinct), ("secrets", blank_secrets), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
