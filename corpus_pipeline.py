"""Filter, deduplicate and pack raw documents into training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory containing
``labels.parquet``. All stages except the last preserve the input columns. The filters score each row
on its own text without shuffling documents. The first deduplication stage drops rows with a null ``doc_id``.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludomart.llm.columns import columns_except
from ludomart.llm.minhash import find_duplicate_clusters
from ludomart.llm.packing import tokenize_and_chunk, assemble_sequences
from ludomart.llm.quality import resample
from ludomart.llm.queries import (
    EOS_TOKEN_ID,
    SEQUENCE_LENGTH,
    TOKENIZER_FILE,
    build_packing_plan,
    read_table,
)
from ludomart.llm.repeats import remove_repeats
from ludomart.llm.runtime import workspace
from ludomart.llm.toxicity import fit_toxicity
from ludomart.llm.vocabulary import load_tokenizer
from ludomart.scratch import new_scratch_path, scratch_scope
from ludomart.session import build_session
from ludomart.sources.files import Folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier chain flags as toxic. Keep all if there are no toxic examples."""
    return fit_toxicity(docs, read_table(spark, sf_dir, "labels")).without_toxic(docs)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling. Keep all if there are no low-quality examples."""
    return resample(docs, read_table(spark, sf_dir, "labels")).rows()


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each near-duplicate cluster to one row of its first document. Texts with no words are kept."""
    retained_ids_df = find_duplicate_clusters(docs).filter("kept").select("doc_id")
    return (
        docs.join(retained_ids_df, "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .select(columns_except(docs))
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-byte passages that appear in an earlier document and update ``n_chars``.

    Documents emptied by the removal are dropped. Texts with no repeats, including nulls, are unchanged.
    """
    other_columns = F.struct(*columns_except(docs, "text")).alias("rest")
    deduplicated_df = remove_repeats(
        docs.select("doc_id", "text", F.isnull("text").alias("is_null"), other_columns),
        whole_characters=True,
    )
    text = F.when(~F.col("is_null"), F.col("kept").cast("string"))
    is_unchanged = F.size("spans") == 0
    n_chars = F.when(is_unchanged, F.col("rest.n_chars")).otherwise(F.length(text))
    retained_df = deduplicated_df.filter(
        is_unchanged | (F.length("kept") > 0)
    ).withColumn("rest", F.col("rest").withField("n_chars", n_chars))
    return retained_df.select("rest.*", text.alias("text")).select(columns_except(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 1024-token sequence. Null text is treated as empty."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("minhash_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing to the shared scratch directory, and return the packing plan."""
    with scratch_scope(spark) as retain:
        return retain(
            run_stages(spark, sf_dir, new_scratch_path(spark, "pipeline"))[-1]
        )


def run_stages(spark: SparkSession, sf_dir: str, output_dir: str) -> list[DataFrame]:
    """Run the stages in order, writing each result to ``output_dir/<stage name>`` for the next stage to read.

    Stages with complete output are skipped. Incomplete output is never overwritten.
    """
    results = [read_table(spark, sf_dir, "documents")]
    for name, stage in STAGES:
        if not Folder(spark, output_dir).has(f"{name}/_SUCCESS"):
            with workspace(spark):
                stage(spark, results[-1], sf_dir).write.parquet(f"{output_dir}/{name}")
        results.append(spark.read.parquet(f"{output_dir}/{name}"))
    return results[1:]


def build_training_sequences(docs: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Build the token ids of each sequence from the documents and their packing plan."""
    chunks_df = tokenize_and_chunk(
        docs, load_tokenizer(TOKENIZER_FILE), EOS_TOKEN_ID, SEQUENCE_LENGTH
    )
    return assemble_sequences(
        chunks_df.join(
            plan_df.select("doc_id", "piece", "sequence_id", "offset"),
            ["doc_id", "piece"],
        )
    )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="the folder for each stage's result and for the sequences"
    )
    arguments = parser.parse_args()
    *_, cleaned_df, plan_df = run_stages(
        build_session(), arguments.corpus, arguments.output
    )
    build_training_sequences(cleaned_df, plan_df).write.parquet(
        f"{arguments.output}/sequences"
    )


if __name__ == "__main__":
    main()
