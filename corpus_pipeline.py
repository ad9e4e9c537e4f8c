"""Pipeline that turns a raw corpus into a layout of packed training sequences.

Each stage consumes the output of the previous one, and all but the last preserve the input
columns. Null text is treated as empty throughout, text is never truncated, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from lotclock.llm.documents import read_documents
from lotclock.llm.exact_dedup import drop_exact_duplicates
from lotclock.llm.mixing import DEFAULT_MIX_CONFIG, mix_documents
from lotclock.llm.near_dedup import drop_near_duplicates
from lotclock.llm.packing import packing_layout
from lotclock.llm.toxicity import train_corpus_toxicity_model, drop_toxic
from lotclock.storage.scratch import Workspace, materialize


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring 0.7 or more under a model trained on labelled data in ``sf_dir``.

    Rows are scored on their text only, so null and duplicate ids don't affect the result.
    """
    return drop_toxic(docs, train_corpus_toxicity_model(spark, sf_dir))


def dedup_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the last occurrence.

    From this stage on, rows must have an id, and rows with the same id count as one document.
    """
    return drop_exact_duplicates(docs)


def dedup_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to approximate the target source mix."""
    return mix_documents(docs, DEFAULT_MIX_CONFIG)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every row, including upsampled copies, into 2,048-token sequences."""
    return packing_layout(docs)


PIPELINE_STAGES = [
    ("toxicity", filter_toxicity),
    ("exact_dedup", dedup_exactly),
    ("near_dedup", dedup_nearly),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the corpus in ``sf_dir``, writing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    *upstream_stages, (_, final_stage) = PIPELINE_STAGES
    with Workspace() as workspace:
        for stage_index, (_, stage) in enumerate(upstream_stages):
            previous_docs, docs = docs, workspace.store(stage(spark, docs, sf_dir))
            if stage_index > 0:
                workspace.discard(previous_docs)
        return materialize(final_stage(spark, docs, sf_dir))
