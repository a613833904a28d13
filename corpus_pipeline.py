"""A pipeline from raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept and returns them with
the same columns; the last returns the pieces of the packed sequences. Stages
are stored as Parquet in between, so that a failure repeats one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.common import stored
from tidemark.llm.language import keep_identified
from tidemark.llm.mixing import repeat_to_weights
from tidemark.llm.packing import pack_into_sequences
from tidemark.llm.secrets import mask_secrets
from tidemark.llm.simhash import keep_one_per_group
from tidemark.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("language identification", keep_identified),
    ("near-duplicate removal", keep_one_per_group),
    ("secret masking", mask_secrets),
    ("source mixing", repeat_to_weights),
    ("sequence packing", pack_into_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline/{name.replace(' ', '_')}")
    return docs
