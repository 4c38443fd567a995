"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. Poor documents go, one document of
each group of near copies stays, personal data is masked, and the rest is packed into
sequences of token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emplens.llm.near_copies import near_copies
from emplens.llm.packing import packed_tokens
from emplens.llm.private_data import mask_private_data
from emplens.llm.quality import keep_good_documents, trusted_ids
from emplens.llm.tables import documents, tokenizer_path
from emplens.session import new_work_dir


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return keep_good_documents(docs, trusted_ids(spark, sf_dir))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near copies of a document that stays."""
    copies = near_copies(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return mask_private_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token ids into training sequences."""
    return packed_tokens(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_quality),
    ("near copies", keep_one_of_each_group),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over ``documents`` under ``sf_dir``, each stored before the next one reads it."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        folder = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.mode("overwrite").parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
