"""From raw documents to token ids, stage by stage.

Each stage takes (spark, docs, sf_dir), works on everything that its
predecessor kept and returns the documents it keeps.  `run` writes each
stage's result and reads it again, so a lost executor or a stopped run costs
one stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firescope.llm.line_dedup import drop_repeated_lines
from firescope.llm.piece_transducer import encode_documents
from firescope.llm.repetition import repetition_rules
from firescope.llm.shingle_join import similar_documents
from firescope.llm.source_mix import mixed_documents
from firescope.session import new_run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the rules on length and repetition."""
    kept = repetition_rules(docs).filter("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier one has; those left without words go."""
    columns = [F.length("text").cast("long").alias(c) if c == "n_chars" else c for c in docs.columns]
    return drop_repeated_lines(docs).filter(r"text rlike '[^\\x20\\x09-\\x0D]'").select(*columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    groups = similar_documents(docs)
    return docs.join(groups.filter("doc_id = component_id").select("doc_id").distinct(), "doc_id", "left_semi").select(*docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the numbers that the target weights of their sources ask for; some come several times."""
    columns = [F.length("text").cast("long").alias(c) if c == "n_chars" else c for c in docs.columns]
    return mixed_documents(docs).select(*columns)


def sentence_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with a model from the folder that TOKENIZER_DIR names."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(docs.select("doc_id", "source", "text"), model)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("source_mix", source_mix),
    ("sentence_pieces", sentence_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of `sf_dir`."""
    folder, docs = new_run_dir(spark, "pipeline"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
