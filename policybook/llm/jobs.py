"""Training-data jobs over the tables of one folder: each applies an operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policybook.llm.importance import draw_like_target
from policybook.llm.lines import remove_repeated_lines
from policybook.llm.merkle import prove_documents
from policybook.llm.mixing import mix_sources
from policybook.llm.packing import pack_documents
from policybook.llm.shared import table
from policybook.llm.simhash import simhash_groups
from policybook.llm.suffixes import remove_repeated_strings
from policybook.llm.topk import top_k
from policybook.llm.toxicity import ToxicityModel, learn_toxicity
from policybook.llm.vectors import near_vectors
from policybook.llm.wavelet import read_token_shards, write_token_shards
from policybook.llm.windows import remove_repeated_windows

TOXIC_FROM = 0.3


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> F.Column:
    """Whether a document is kept for measuring and never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def toxicity_model(spark: SparkSession, folder: str, docs: DataFrame | None = None) -> ToxicityModel:
    docs = table(spark, folder, "documents") if docs is None else docs
    return learn_toxicity(docs, table(spark, folder, "labels"), ~held_out())


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all texts as token shards, read them back and return each document's place and checksum."""
    shards = write_token_shards(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_token_shards(spark, shards).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity."""
    scores = toxicity_model(spark, folder).score(table(spark, folder, "documents"), keep=["doc_id"])
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all vectors."""
    return top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def repeated_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 35 words or more that the corpus holds more than once."""
    cut = remove_repeated_windows(table(spark, folder, "documents"), window=35)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents by SimHash fingerprints of three-word shingles."""
    groups = simhash_groups(table(spark, folder, "documents"), shingle=3, max_bits=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Even out the sources of all documents, using no source more than twice."""
    return mix_sources(table(spark, folder, "documents"), max_repeats=2)


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Group all vectors of one label by cosine."""
    return near_vectors(table(spark, folder, "embeddings"), least_cosine=0.93)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    pieces = pack_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that repeat an earlier line of any document, up to two edits."""
    return remove_repeated_lines(table(spark, folder, "documents"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove strings of 400 bytes or more that the corpus holds more than once."""
    cut = remove_repeated_strings(table(spark, folder, "documents"), length=400)
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Check all documents against the root of their manifest, half of them as received without line breaks."""
    stripped = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    received = F.when(stripped, F.replace(F.col("text"), F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    return prove_documents(table(spark, folder, "documents"), received).withColumn("proof_sha256", F.sha2("proof", 256)).drop("proof")


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the documents, preferring those that read like the benchmark."""
    drawn = draw_like_target(table(spark, folder, "documents"), table(spark, folder, "benchmark"), percent=10, least_words=20)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
