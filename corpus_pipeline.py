"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, data_dir). All but the last return documents with the same schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.files import StoragePath
from tillflow.llm.corpus import BENCHMARK, DOCUMENTS
from tillflow.llm.decontamination import drop_contaminated
from tillflow.llm.line_dedup import apply_bitmaps, compute_keep_bitmaps
from tillflow.llm.near_dedup import drop_near_duplicates
from tillflow.llm.quality import drop_low_quality
from tillflow.llm.queries import packing_manifest
from tillflow.scratch import create_scratch_folder, scratch_scope
from tillflow.sinks.folders import write_new


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (e.g. null or empty text) and sources where most fail."""
    return drop_low_quality(docs.select(*DOCUMENTS.columns))


def dedup_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines seen in an earlier document. All rows are kept, even if the text is null or emptied."""
    deduped_df = apply_bitmaps(
        docs.select(*DOCUMENTS.columns), compute_keep_bitmaps(docs)
    )
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return deduped_df.withColumn("n_chars", n_chars).select(*DOCUMENTS.columns)


def dedup_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster. Repeated rows and empty texts are duplicates too."""
    return drop_near_duplicates(docs.select(*DOCUMENTS.columns))


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with a benchmark item. Null and empty texts never match."""
    return drop_contaminated(
        docs.select(*DOCUMENTS.columns), BENCHMARK.read(spark, data_dir)
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign every piece of every document to a sequence. Null or empty text yields only the EOS token."""
    return packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in `data_dir`, writing each output to Parquet for the next stage.

    Once a stage's output is written, its scratch tables and the previous stage's output are deleted.
    """
    docs = DOCUMENTS.read(spark, data_dir)
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = StoragePath(spark, create_scratch_folder(spark, name))
        with scratch_scope():
            docs = write_new(stage(spark, docs, data_dir), f"{stage_dir.path}/rows")
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs
