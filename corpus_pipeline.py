"""Cleans a corpus of documents for training, stage by stage.

Each stage takes what the one before kept.  Its result is written as Parquet to
the session's shared folder and read again, so a lost executor costs one stage.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.llm.decontamination import find_contamination
from quaystone.llm.lines import remove_repeated_lines
from quaystone.llm.ngram_join import near_duplicate_groups
from quaystone.llm.pieces import encode_documents
from quaystone.llm.quality import quality_verdicts
from quaystone.sources.storage import storage_path
from quaystone.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the plain limits or lie far from the prose of their language and source."""
    kept = quality_verdicts(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes passages that an earlier document has; documents of which nothing is left go."""
    cleaned = remove_repeated_lines(docs).where("lines_removed = 0 or trim(text) <> ''")
    changed = F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")
    return cleaned.withColumn("n_chars", changed).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    first = near_duplicate_groups(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark; the search learns from all documents that are left."""
    found = find_contamination(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def piece_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, the bytes each token stands for, and the decoded text."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("piece encoding", piece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` under ``sf_dir``."""
    folder = storage_path(spark, "corpus", uuid.uuid4().hex)

    def apply(docs: DataFrame, stage) -> DataFrame:
        name, function = stage
        path = f"{folder}/{name.replace(' ', '_')}"
        function(spark, docs, sf_dir).write.parquet(path)
        return spark.read.parquet(path)

    return reduce(apply, STAGES, read_table(spark, sf_dir, "documents"))
