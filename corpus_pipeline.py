"""From raw documents to training tokens, in stages.

Each stage takes the session, its predecessor's documents and the folder of tables, and
returns a DataFrame; all but the last return documents with the columns they came with.
``run`` writes every stage's result to the shared work folder and reads it again, so that
a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.context import new_run_dir
from sensorlake.llm import exact_dedup, jobs, mixing, near_dedup, sentencepieces, toxicity
from sensorlake.llm.common import read_table

NEAR_PERCENT = 80


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the classifier, fitted to all labels, finds toxic."""
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.keep_clean(docs, model, jobs.TOXIC_FROM)


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each family of near-duplicates."""
    return near_dedup.keep_one_of_each(docs, NEAR_PERCENT)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bring the sources to their target weights; a document may go, stay or come twice."""
    return mixing.mix_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to."""
    return sentencepieces.encode_texts(docs, jobs.piece_model()).select(
        "doc_id", F.size("ids").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("mixing", mixed),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_run_dir(spark, "corpus-pipeline")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
