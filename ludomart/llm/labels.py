"""Prepare labelled documents for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludomart.llm.columns import sanitize_utf8


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_samples: int
) -> DataFrame:
    """Sample up to ``max_samples`` rows of ``labels`` by ``doc_id`` hash and join them to their ``text``.

    ``labels`` must contain only ``doc_id`` and a few flag columns. The sample is bounded in size, so it is
    broadcast to avoid shuffling the document text.
    """
    matched_labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(
        F.xxhash64("doc_id"), *labels.columns
    ).limit(max_samples)
    return docs.select("doc_id", sanitize_utf8().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )


def merge_document_flags(labels: DataFrame, *flag_cols: str) -> DataFrame:
    """Return one row per ``doc_id`` with at least one non-null flag. Conflicting values resolve to true."""
    flags = labels.groupBy("doc_id").agg(
        *(F.max(F.col(name).cast("boolean")).alias(name) for name in flag_cols)
    )
    return flags.filter(
        F.col("doc_id").isNotNull() & F.coalesce(*flag_cols).isNotNull()
    )
