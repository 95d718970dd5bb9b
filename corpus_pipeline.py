"""From raw documents to packed training sequences: filter, deduplicate, mix and pack a corpus.

Each stage takes the documents that the one before it kept, and writes its result before the
next one starts, so a lost executor costs at most a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgate.llm.common import saved, table
from feedgate.llm.mixing import mixed_documents
from feedgate.llm.packing import pack_documents
from feedgate.llm.quality import good_documents
from feedgate.llm.simhash import one_of_each_group
from feedgate.llm.substring import remove_repeated_passages
from feedgate.llm.tokens import BYTE_BPE, vocabulary_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return good_documents(docs, table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each_group(docs, shingle_words=3, max_bits=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that occur more than once out of the texts."""
    return remove_repeated_passages(docs, window=35)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in an order that holds each source's target share throughout."""
    return mixed_documents(docs, place="mix_place")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign all tokens of the documents to training sequences, numbered in the order of the mix."""
    return pack_documents(docs, vocabulary_path(BYTE_BPE), place="mix_place")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``; returns the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
