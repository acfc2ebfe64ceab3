"""Standard corpus jobs over a folder of Parquet tables, each a function of (spark, folder).

Tokenizer files are taken from the folder that the environment variable
``TOKENIZER_DIR`` names. Digests of ids, spans and texts stand in for the
values themselves, so results stay small and easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerlens.llm import (byte_pairs, licences, neighbours, packing, personal, quality, repeated_passages, secrets, simhash,
                             token_files)
from partnerlens.session import fresh_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_file(name: str) -> str:
    """Path of a public tokenizer's file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near duplicates."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, scored by a classifier that learns from trusted good and unlabelled texts."""
    docs = _table(spark, folder, "documents")
    return quality.score(docs, quality.learn(docs, _table(spark, folder, "labels")))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's credentials and random strings, as counts, spans and a digest of the credential spans."""
    found = secrets.find_secrets(_table(spark, folder, "documents"), vocabulary_file("byte_bpe_50k.tiktoken"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of byte-pair tokens, with digests of the ids and of the text decoded from them."""
    found = byte_pairs.round_trip(_table(spark, folder, "documents"), vocabulary_file("byte_bpe_multi_50k.tiktoken"))
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequences of all documents, with a checksum of each sequence's ids."""
    found = packing.pack(_table(spark, folder, "documents"), vocabulary_file("byte_bpe_50k.json"))
    return found.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                        "sequence_id", "offset")


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id files in the shared folder; return each document's place and checksum from them."""
    target = fresh_folder(spark, "token-ids")
    token_files.write(_table(spark, folder, "documents"), target, vocabulary_file("word_bpe_49k.json"))
    return token_files.read(spark, target).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth vector."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors.where("vec_id % 20 = 0"), vectors)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data, as counts, spans and a digest of the spans of known forms."""
    found = personal.find_personal_data(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's licence notices and their families."""
    return licences.find_licences(_table(spark, folder, "documents"))


def text_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words, how many of them lie in passages that occur elsewhere, and a digest of the others."""
    found = repeated_passages.remove_repeats(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
