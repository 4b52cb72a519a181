"""End-to-end pipeline tests on a corpus with injected test cases. Toxic and malformed texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from ludomart.llm.queries import read_table
from tests.llm.corpora import CONFLICTING_COLUMNS, apply_random_edits, generate_text
from tests.support import to_records

TOXIC, JUNK = range(100, 130), range(130, 160)
COPY, NEAR_COPY, QUOTING, ONLY_QUOTING, NULL, EMPTY = range(200, 206)


def write_corpus(data_dir, rows: list[tuple], labels: list[tuple]) -> str:
    column_types = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    column_types |= {"n_chars": pa.int64()} | dict.fromkeys(
        CONFLICTING_COLUMNS, pa.string()
    )
    extra_fields = dict.fromkeys(CONFLICTING_COLUMNS, "clash")
    doc_records = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or ""), **extra_fields}
        for doc_id, text in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(doc_records, pa.schema(column_types)),
        data_dir / "documents.parquet",
    )
    label_schema = pa.schema(dict.fromkeys(("doc_id", "quality", "toxic"), pa.int64()))
    label_records = [dict(zip(label_schema.names, row)) for row in labels]
    pq.write_table(
        pa.Table.from_pylist(label_records, label_schema), data_dir / "labels.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_the_expected_documents(spark, tokenizer, tmp_path):
    rng = random.Random(17)
    texts = {doc_id: generate_text(rng, 150) for doc_id in range(JUNK.stop)}
    texts |= {doc_id: texts[doc_id] + " stupid idiot, stupid trash" for doc_id in TOXIC}
    texts |= {doc_id: texts[doc_id].upper().replace(" ", "!!! ") for doc_id in JUNK}
    texts |= {
        COPY: texts[0],
        NEAR_COPY: apply_random_edits(rng, texts[1], 1),
        NULL: None,
        EMPTY: "",
    }
    original_text = generate_text(rng, 150)
    texts |= {
        QUOTING: f"{original_text}\n{texts[2][:400]}\nka",
        ONLY_QUOTING: texts[3][:400],
    }
    labels = [
        (doc_id, int(doc_id not in JUNK), int(doc_id in TOXIC))
        for doc_id in range(0, JUNK.stop, 2)
    ]
    data_dir = write_corpus(
        tmp_path, [*texts.items(), (5, texts[5]), (None, original_text)], labels
    )

    remaining_ids, input_dtypes = {*texts, None}, read_table(
        spark, data_dir, "documents"
    ).dtypes
    *stage_dfs, plan_df = corpus_pipeline.run_stages(
        spark, data_dir, f"{data_dir}/output"
    )
    for docs_df, removed_ids in zip(
        stage_dfs, (TOXIC, JUNK, (COPY, NEAR_COPY, None), [ONLY_QUOTING]), strict=True
    ):
        remaining_ids -= set(removed_ids)
        assert (
            docs_df.dtypes == input_dtypes
            and {row["doc_id"] for row in to_records(docs_df)} == remaining_ids
        )

    texts[QUOTING] = f"{original_text}\n\nka"
    expected = [
        (doc_id, texts[doc_id], len(texts[doc_id] or ""), "clash")
        for doc_id in sorted(remaining_ids)
    ]
    assert (
        sorted(docs_df.select("doc_id", "text", "n_chars", "kept").collect())
        == expected
    )
    packed_bytes = b"".join(
        row["ids"]
        for row in to_records(
            corpus_pipeline.build_training_sequences(docs_df, plan_df)
        )
    )
    expected_tokens = (
        token
        for doc_id in remaining_ids
        for token in (*tokenizer.encode(texts[doc_id] or "").ids, 2)
    )
    assert sorted(np.frombuffer(packed_bytes, "<u4")) == sorted(expected_tokens)
    assert (
        corpus_pipeline.run_stages(spark, data_dir, f"{data_dir}/output")[
            -1
        ].inputFiles()
        == plan_df.inputFiles()
    )


def test_empty_corpus_produces_empty_plan(spark, tmp_path):
    plan_df = corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))
    assert plan_df.isEmpty() and "sequence_id" in plan_df.columns
