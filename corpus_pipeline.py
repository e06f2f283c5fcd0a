"""From raw documents to training tokens: five steps, each a table of its own.

Low-quality documents go, one of each group of near duplicates stays, secrets
are masked, sources are mixed to their target weights, and the mix is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.llm.near_duplicates import drop_near_duplicates
from revlens.llm.sampled_pieces import encode_sampled
from revlens.llm.secret_spans import remove_secrets
from revlens.llm.source_mix import draw_mix
from revlens.llm.text import read_table, stored
from revlens.llm.token_quality import filter_quality


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return filter_quality(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return remove_secrets(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return draw_mix(docs)


def encode_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return encode_sampled(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("mixing", mix_to_weights),
    ("encoding", encode_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all steps to the folder's documents; each step's table is stored before the next begins."""
    docs = read_table(spark, folder, "documents")
    for name, step in STAGES:
        docs = stored(step(spark, docs, folder), f"pipeline-{name}")
    return docs
