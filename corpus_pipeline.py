"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (spark, documents, root) and works on all that the
stage before has kept.  Its result is written to the shared folder and read
again, so a lost executor costs no more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.llm import jobs
from mercato.plans.store import run_folder

STAGES = [
    ("toxicity", jobs.drop_toxic),
    ("quality", jobs.drop_low_quality),
    ("near_duplicates", jobs.drop_near_duplicates),
    ("mixing", jobs.repeat_to_weights),
    ("packing", jobs.pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed sequences of ``root``'s documents."""
    folder = run_folder(spark, "corpus")
    documents = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, documents, root).write.parquet(f"{folder}/{name}")
        documents = spark.read.parquet(f"{folder}/{name}")
    return documents
