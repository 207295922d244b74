"""Prepare a text corpus for training: five stages over ``documents``.

Each stage takes a session, the documents that the one before kept, and the
folder of the tables.  Its result is written as Parquet and read again, so a
lost executor repeats work of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rebill.llm import jobs
from rebill.llm.bpe import encode_documents
from rebill.llm.exact_duplicates import drop_exact_duplicates
from rebill.llm.language import keep_identified
from rebill.llm.mixing import mixed_documents
from rebill.llm.near_duplicates import drop_near_duplicates
from rebill.session import run_folder


def identify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language; null texts and texts without letters go."""
    return keep_identified(docs)


def exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the weighted mix of sources takes them."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as token ids."""
    encoded = encode_documents(docs, jobs.tokenizer("byte_bpe_50k.json"))
    return encoded.select("doc_id", "lang", "source", "n_tokens", "ids")


STAGES = [
    ("language identification", identify),
    ("exact duplicates", exact),
    ("near duplicates", near),
    ("source mix", mix),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole of ``documents``; returns the last one's rows."""
    docs, folder = jobs.documents(spark, sf_dir), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
