"""Corpus preparation: toxic documents, boilerplate lines and near copies go, the rest is packed.

Each stage is a function of (spark, docs, data folder) that returns a
DataFrame; ``run`` writes each stage's result to the shared run folder and
reads it back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.llm.common import fresh, read_table, written
from cabmeter.llm.line_dedup import drop_boilerplate
from cabmeter.llm.queries import TOXIC, packed_pieces, toxicity_model
from cabmeter.llm.simhash import near_duplicate_groups
from cabmeter.llm.toxicity import score_toxicity
from cabmeter.session import ship_code


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the toxicity model does not reject."""
    ship_code()
    score = fresh(docs, "toxicity")
    scored = score_toxicity(docs, toxicity_model(spark, docs, data_dir))
    return scored.where(F.col(score) < TOXIC).select(*docs.columns)


def drop_site_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove boilerplate lines from the texts; every document stays."""
    return drop_boilerplate(docs, host="source", max_ratio=0.1, min_pages=10).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Of rows that repeat an id one stays.  Rows without an id cannot be named
    as the one to keep, so all of them stay.
    """
    ship_code()
    groups = near_duplicate_groups(docs, shingle_words=3, max_bits=3)
    chosen = groups.where("doc_id = component_id").select("doc_id").distinct()
    named = docs.join(chosen, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id is null"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences; ``ids`` holds each piece's tokens."""
    ship_code()
    return packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_site_lines),
    ("simhash near-dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
