"""Pipeline that turns raw documents into shards of token ids in training order.

    spark-submit --conf spark.checkpoint.dir=/shared/scratch \\
                 --conf spark.hostsieve.outputDir=/shared/out corpus_pipeline.py /data/corpus

Each stage takes the session, the previous stage's output and the input table directory. All stages
but the last return input rows unchanged, including any extra columns. Null text is treated as
empty, long text is not truncated, and empty input produces empty output. Ties within a group, a
sample or the token stream are broken by `doc_id` and then by text hash. When rows equal on both
are deduplicated, the row whose remaining columns sort first as JSON is kept.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostsieve.llm.decontamination import find_contamination
from hostsieve.llm.documents import filter_documents, replicate_documents
from hostsieve.llm.mixing import mix_sources
from hostsieve.llm.quality import score_quality
from hostsieve.llm.queries import read_corpus_table
from hostsieve.llm.simhash import near_duplicates
from hostsieve.llm.tokens import Vocabulary
from hostsieve.llm.training_order import write_shards
from hostsieve.scale.scratch import create_output_dir, save, scratch_scope
from hostsieve.session import get_session


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows that pass the quality rules.

    Empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    return filter_documents(docs, score_quality(docs).filter("kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group. Empty texts form one group."""
    canonical_docs = near_duplicates(docs).filter("is_first").distinct()
    return replicate_documents(docs, canonical_docs.withColumn("copies", F.lit(1)))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the rows that contain a benchmark passage.

    Empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    contamination = find_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return filter_documents(docs, contamination.filter(F.col("n_hit") == 0))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source mixture weights.

    Copies keep their original id. A null source is treated as a source of its own.
    """
    return replicate_documents(docs, mix_sources(docs), also_by=["source"])


def write_training_order(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Write all rows to shards, spreading out a document's copies, and return the sequences."""
    document_window = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    copy_number = F.row_number().over(document_window)
    output_dir = create_output_dir(spark, "shards")
    return write_shards(docs, output_dir, Vocabulary.load(), copy_number=copy_number)


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
    ("training_order", write_training_order),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, each reading the previous stage's Parquet output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_dir = create_output_dir(spark, "corpus")
    *selection_stages, (last_name, last_stage) = STAGES
    for name, stage in selection_stages:
        with scratch_scope(spark):
            docs = save(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return save(last_stage(spark, docs, sf_dir), f"{output_dir}/{last_name}")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into shards of token ids."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    tables = parser.parse_args().tables
    print(f"{run(get_session(), tables).count()} sequences written")
