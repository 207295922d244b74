"""Corpus jobs over a folder of Parquet tables.

Each takes a session and the folder, reads the whole table it works on and
returns one operator's result in columns that are easy to compare: ids, counts
and digests.  The operators themselves give texts, ids and files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebill.llm import bpe, exact_duplicates, language, licences, mixing, near_duplicates, packing, token_files
from rebill.session import run_folder

END_ID = 2
SEQUENCE_TOKENS = 2048


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def tokenizer(name: str) -> str:
    """A tokenizer file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked."""
    return near_duplicates.near_duplicate_groups(documents(spark, folder))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-pair ids of every document and the texts they decode to, as digests."""
    return bpe.round_trip_digests(documents(spark, folder), tokenizer("byte_bpe_50k.json"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the documents, with place and family."""
    docs = documents(spark, folder)
    return licences.scan_licences(docs, licences.train(docs))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mix of all sources takes of each document."""
    return mixing.mix_sources(documents(spark, folder))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are equal but for white space."""
    return exact_duplicates.exact_duplicate_groups(documents(spark, folder))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learnt from the labelled ones."""
    docs = documents(spark, folder)
    return language.identify_languages(docs, language.train(docs))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the ids of all documents to token files and reads them back:
    where each document starts, its length and a checksum of its ids."""
    manifest = token_files.write_token_files(
        documents(spark, folder), tokenizer("word_bpe_49k.json"), run_folder(spark, "token-files"), END_ID
    )
    return token_files.read_token_files(manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents in training sequences: each piece of a document
    with its sequence, its offset there and a checksum of its ids."""
    pieces = packing.cut_documents(documents(spark, folder), tokenizer("byte_bpe_50k.json"), SEQUENCE_TOKENS, 0)
    spans = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack_pieces(spans, SEQUENCE_TOKENS)
