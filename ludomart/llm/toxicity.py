"""Toxicity scoring with a classifier chain, where each model uses earlier categories' probabilities as features."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludomart.llm.arrays import (
    flatten_bytes,
    flatten_lists,
    to_list_array,
    run_starts,
    iter_batch_ranges,
)
from ludomart.llm.chains import Features, CategoryClassifier, fit_chain, predict_chain
from ludomart.llm.columns import map_column_in_batches, apply_numeric_udf, sanitize_utf8
from ludomart.llm.labels import merge_document_flags, sample_labelled_documents
from ludomart.llm.runtime import workspace
from ludomart.llm.words import Words, hash_ngrams, split_words
from ludomart.scratch import materialize

# Common abusive English words by category. They only categorize documents that are already labelled toxic.
LEXICON = {
    "insult": (
        "idiot",
        "idiots",
        "moron",
        "morons",
        "stupid",
        "dumb",
        "fool",
        "imbecile",
        "loser",
        "jerk",
        "clown",
    ),
    "contempt": (
        "scum",
        "trash",
        "garbage",
        "filth",
        "vermin",
        "worthless",
        "disgusting",
        "pathetic",
        "subhuman",
    ),
    "threat": ("kill", "murder", "shoot", "stab", "strangle", "lynch"),
}
FOLDS = 3
# Prefix lengths used as stems alongside full words, so that rare forms share features with related words.
STEM_BYTES = (4, 5, 6, 7, 8)
# A keyword feature saturates at two occurrences, plus one for every this many words in the text.
KEYWORD_SPACING = 200


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted chain: its ``categories``, classifiers (``links``), and hashed keywords and stems (``cues``)."""

    categories: Sequence[str]
    cues: np.ndarray
    links: list[CategoryClassifier]

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id``, each ``p_<category>``, and ``toxic``, true if the last category meets the threshold.

        Scores full texts without a shuffle. Each input row produces one output row, including duplicates and rows
        with a null ``doc_id``. Null text is treated as empty and matches no keywords. Other columns are ignored.
        """
        schema = ", ".join(f"`p_{name}` double" for name in self.categories)
        scored_df = map_column_in_batches(
            docs, ["doc_id"], sanitize_utf8(), self._predict, schema
        )
        return scored_df.withColumn(
            "toxic", scored_df[len(self.categories)] >= threshold
        )

    def without_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Drop rows whose own text ``score`` would flag as toxic. Keeps all columns and does not shuffle."""
        overall_score = apply_numeric_udf(
            docs.sparkSession, sanitize_utf8(), lambda texts: self._predict(texts)[-1]
        )
        return docs.filter(overall_score < threshold)

    def _predict(self, texts: pa.Array) -> list[np.ndarray]:
        return predict_chain(
            self.links, _extract_keyword_features(_words(texts), self.cues)
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    lexicon: Mapping[str, Sequence[str]] = LEXICON,
    max_samples: int = 50_000,
    max_keywords: int = 2_000,
) -> ToxicityModel:
    """Fit a classifier chain on up to ``max_samples`` documents that have ``labels``.

    ``categories`` lists the label columns in chain order, with the overall label last. Categories in
    the ``lexicon`` that have no label column come first; a document belongs to one if its overall
    label is positive and it contains one of the category's words.

    Spark counts all words and stems in the sample and selects the ``max_keywords`` most associated with
    any positive label, regardless of language. Only the keyword feature matrix is collected. Near duplicates
    are deduplicated before training. Null labels are unknown, and a category with no examples has probability 0.
    """
    spark = docs.sparkSession
    seeds = {
        name: _words(pa.array(words)).hashes()
        for name, words in lexicon.items()
        if name not in categories
    }
    flags = F.array(
        *(F.coalesce(F.col(name).cast("double"), F.lit(np.nan)) for name in categories)
    ).alias("flags")
    with workspace(spark):
        flags_df = merge_document_flags(labels, *categories).select("doc_id", flags)
        deduplicated_df = materialize(
            _drop_near_duplicates(
                sample_labelled_documents(docs, flags_df, max_samples)
            )
        )
        sample_df = sample_labelled_documents(docs, deduplicated_df, max_samples)
        lexicon_hashes = np.concatenate([np.empty(0, np.uint64), *seeds.values()])
        keywords = np.union1d(
            lexicon_hashes,
            _select_terms_by_chi_squared(sample_df, deduplicated_df, max_keywords),
        )
        features, flat_targets = _collect_features(sample_df, keywords)
    targets = flat_targets.reshape(-1, len(categories))
    match_counts = [
        np.bincount(
            features.rows, np.isin(keywords, seed)[features.columns], len(targets)
        )
        for seed in seeds.values()
    ]
    targets = np.column_stack(
        [*((count > 0) * targets[:, -1] for count in match_counts), targets]
    )
    classifiers = fit_chain(
        features,
        targets,
        np.arange(len(targets)) % FOLDS,
        np.isin(keywords, lexicon_hashes),
    )
    return ToxicityModel((*seeds, *categories), keywords, classifiers)


def _words(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), marks_apart=True)


def _extract_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and stem."""
    text_indices = words.owners()
    stems = [words.stems(size) for size in STEM_BYTES]
    hashes = np.concatenate([words.hashes(), *(hashes for _, hashes in stems)])
    return (
        np.concatenate(
            [text_indices, *(text_indices[has_stem] for has_stem, _ in stems)]
        ),
        hashes,
    )


def _extract_keyword_features(words: Words, keywords: np.ndarray) -> Features:
    """Compute keyword densities from 0 to 1 for each text, so that a single match has little weight in a long text."""
    text_indices, hashes = _extract_terms(words)
    keyword_indices = pc.index_in(hashes, pa.array(keywords)).fill_null(-1).to_numpy()
    pairs, counts = np.unique(
        text_indices[keyword_indices >= 0] << 32
        | keyword_indices[keyword_indices >= 0],
        return_counts=True,
    )
    rows = pairs >> 32
    word_counts = np.diff(words.bounds)
    density = np.minimum(counts / (2 + word_counts[rows] / KEYWORD_SPACING), 1)
    return Features(
        rows, pairs & 0xFFFFFFFF, density, (len(word_counts), len(keywords))
    )


def _drop_near_duplicates(sample_df: DataFrame) -> DataFrame:
    """Deduplicate documents by flags and minimum shingle hash, returning ``doc_id`` and ``flags``."""

    def compute_minhash(texts: pa.Array) -> list[np.ndarray]:
        words = split_words(texts)
        shingles, offsets = hash_ngrams(words.hashes(), words.bounds, 5)
        min_hashes = np.minimum.reduceat(
            np.append(shingles.view(np.int64), 2**63 - 1), offsets[:-1]
        )
        return [min_hashes * (np.diff(offsets) > 0)]

    signatures_df = map_column_in_batches(
        sample_df, ["doc_id", "flags"], F.col("text"), compute_minhash, "shingle long"
    )
    return (
        signatures_df.groupBy("shingle", "flags")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", "flags")
    )


def _select_terms_by_chi_squared(
    sample_df: DataFrame, labels: DataFrame, max_terms: int
) -> np.ndarray:
    """Select the top terms by chi-squared statistic, among those more than twice as common in flagged texts."""
    is_flagged = F.array_contains("flags", 1.0).alias("flagged")
    num_flagged, num_docs = labels.agg(F.count_if(is_flagged), F.count("*")).first()
    counts_df = sample_df.select("text", is_flagged).mapInArrow(
        _count_terms, "term long, flagged long, texts long"
    )
    totals_df = counts_df.groupBy("term").agg(
        F.sum("flagged").alias("flagged"), F.sum("texts").alias("texts")
    )
    flagged_freq = F.col("flagged")
    doc_freq = F.col("texts")
    candidates_df = totals_df.filter(
        (flagged_freq > 1)
        & (
            flagged_freq * (num_docs - num_flagged)
            > 2 * (doc_freq - flagged_freq) * num_flagged
        )
    )
    chi_squared = (flagged_freq * num_docs - doc_freq * num_flagged) ** 2 / (
        doc_freq * (num_docs - doc_freq) + 1
    )
    return (
        candidates_df.orderBy(chi_squared.desc(), "term")
        .limit(max_terms)
        .toArrow()["term"]
        .to_numpy()
        .view(np.uint64)
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency in all texts and in flagged texts, a few megabytes of input at a time."""
    for batch in batches:
        for start, end in iter_batch_ranges(
            np.diff(flatten_bytes(batch["text"])[1]), 2**22
        ):
            texts, is_flagged = batch[start:end].columns
            text_indices, hashes = _extract_terms(_words(texts))
            terms = pa.array(hashes.view(np.int64)).dictionary_encode()
            pairs = np.sort(text_indices << 32 | terms.indices.to_numpy())
            pairs = pairs[run_starts(pairs)]
            term_indices = pairs & 0xFFFFFFFF
            num_terms = len(terms.dictionary)
            flagged_freq = np.bincount(
                term_indices[np.asarray(is_flagged)[pairs >> 32]], minlength=num_terms
            )
            yield pa.record_batch(
                {
                    "term": terms.dictionary,
                    "flagged": flagged_freq,
                    "texts": np.bincount(term_indices),
                }
            )


def _collect_features(
    sample_df: DataFrame, keywords: np.ndarray
) -> tuple[Features, np.ndarray]:
    """Collect the sample's keyword feature matrix and flags to the driver, ordered by ``doc_id``."""

    def featurize(texts: pa.Array) -> list[pa.Array]:
        features = _extract_keyword_features(_words(texts), keywords)
        offsets = np.searchsorted(features.rows, np.arange(len(texts) + 1))
        return [
            to_list_array(features.columns.astype(np.int32), offsets),
            to_list_array(features.values.astype(np.float32), offsets),
        ]

    features_df = map_column_in_batches(
        sample_df,
        ["doc_id", "flags"],
        F.col("text"),
        featurize,
        "cues array<int>, values array<float>",
    )
    table = features_df.dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id")
    (columns, offsets), (values, _), (flags, _) = (
        flatten_lists(table[name]) for name in ("cues", "values", "flags")
    )
    rows = np.repeat(np.arange(len(table)), np.diff(offsets))
    return Features(rows, columns, values, (len(table), len(keywords))), flags
