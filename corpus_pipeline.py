"""From raw documents to packed training sequences, stage by stage.

Each stage works on all documents that the one before it kept; what lies
between two stages is stored as Parquet, so a run can be looked into and a
lost executor never sends it back to the start.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from staffrate.llm.exact_dedup import drop_exact_duplicates
from staffrate.llm.language_id import keep_determined
from staffrate.llm.packing import pack_documents
from staffrate.llm.secret_scan import mask_secrets
from staffrate.llm.simhash import drop_near_duplicates
from staffrate.session import run_folder


def language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told, and fill in the language of those without a label."""
    return keep_determined(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: three-word shingles, at most two differing bits."""
    return drop_near_duplicates(docs, width=3, radius=2)


def secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask secrets in the texts; every document stays."""
    return mask_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the tokenised documents, with their token ids, in training sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("language", language),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents`` table; returns the packed pieces."""
    docs, work = spark.read.parquet(f"{folder}/documents.parquet"), run_folder(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{place}")
        docs = spark.read.parquet(f"{work}/{place}")
    return docs
