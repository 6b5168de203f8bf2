"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept, and its result is written to the
shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policybook.llm.jobs import TOXIC_FROM, tokenizer_file, toxicity_model
from policybook.llm.lines import remove_repeated_lines
from policybook.llm.mixing import mix_sources
from policybook.llm.packing import pack_documents
from policybook.llm.shared import join_small, quoted, table
from policybook.llm.simhash import simhash_groups
from policybook.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that score as toxic."""
    scored = toxicity_model(spark, sf_dir, docs).score(docs)
    return scored.where(F.col("score") < TOXIC_FROM).select(*quoted(docs.columns))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that an earlier document or line already holds out of the texts."""
    return remove_repeated_lines(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    groups = simhash_groups(docs, shingle=3, max_bits=3)
    copies = materialize(groups.where("doc_id <> component_id").select("doc_id"), "copies")
    return join_small(docs, copies, "doc_id", "left_anti").select(*quoted(docs.columns))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Even out the sources by using small ones up to twice, and shuffle the result."""
    mixed = mix_sources(docs, max_repeats=2)
    return mixed.repartitionByRange("mix_order").sortWithinPartitions("mix_order").select(*quoted(docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed sequences."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
