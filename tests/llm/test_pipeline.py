"""Test the pipeline end to end on the smallest sample dataset with injected test documents."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from probelake.llm.corpus import COLUMNS, resolve_tokenizer_path
from probelake.llm.packing import TOKENIZER
from probelake.scratch import stage_as_parquet
from tests.llm.texts import random_text, with_conflicting_columns

NULL, EMPTY, FOREIGN, TOXIC, CLEAN, COPY, NEAR_COPY, QUOTING, ALSO_QUOTING, LONG = (
    range(9000, 9010)
)


def write_corpus(output_dir, source_dir, transform_rows):
    for name in ("documents", "labels"):
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(transform_rows(name, table.to_pylist()), table.schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def planted(sample_data):
    """Return synthetic texts by document ID, sampling words from documents labelled clean."""
    labels = pq.read_table(f"{sample_data}/labels.parquet").to_pylist()
    clean_ids = {
        row["doc_id"] for row in labels if row["toxic"] == 0 and row["quality"] == 1
    }
    docs = pq.read_table(f"{sample_data}/documents.parquet").to_pylist()
    words = " ".join(
        row["text"]
        for row in docs
        if row["doc_id"] in clean_ids and row["lang"] == "en"
    ).split()
    rng = np.random.default_rng(1)
    texts = [
        " ".join(rng.choice(words, size)) for size in (300, 60, 200, 200, 40, 30_000)
    ]
    # The insults are synthetic test data.
    return {
        NULL: None,
        EMPTY: "",
        FOREIGN: random_text(1, 200, "абвгдежз"),
        TOXIC: f"{texts[4]} you stupid idiot, worthless moron",
        CLEAN: texts[0],
        COPY: texts[0],
        NEAR_COPY: f"{texts[0]} and the",
        QUOTING: f"{texts[2]}1{texts[1]}",
        ALSO_QUOTING: f"{texts[1]}2{texts[3]}",
        LONG: texts[5],
    }


def test_each_stage_processes_previous_stage_output(
    spark, sample_data, planted, tmp_path
):
    extra_rows = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
        for doc_id, text in planted.items()
    ]
    extra_rows += [extra_rows[CLEAN - NULL], {"text": planted[CLEAN]}]
    data_dir = write_corpus(
        tmp_path,
        sample_data,
        lambda name, rows: rows + extra_rows * (name == "documents"),
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    remaining_ids = set(planted)
    *filters, (_, pack) = corpus_pipeline.STAGES
    dropped_ids_by_stage = [{NULL, EMPTY, FOREIGN}, {TOXIC}, {COPY, NEAR_COPY}, set()]
    for (name, stage), dropped_ids in zip(filters, dropped_ids_by_stage):
        docs_df = stage_as_parquet(
            stage(spark, with_conflicting_columns(docs_df), data_dir), name
        )
        remaining_ids = remaining_ids - dropped_ids
        texts = dict(docs_df.select("doc_id", "text").collect())
        assert tuple(docs_df.columns) == COLUMNS["documents"]
        assert texts.keys() & planted.keys() == remaining_ids
    assert (
        docs_df.filter("n_chars <> length(text)").isEmpty()
        and docs_df.count() == len(texts) > 700
    )
    assert (texts[CLEAN], texts[LONG]) == (planted[CLEAN], planted[LONG])
    assert texts[QUOTING].endswith("1") and texts[ALSO_QUOTING].startswith("2")

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    token_ids = {}
    for chunk in sorted(
        pack(spark, with_conflicting_columns(docs_df), data_dir).collect()
    ):
        token_ids.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    assert {
        doc_id: tokenizer.decode(row[:-1]) for doc_id, row in token_ids.items()
    } == texts


def test_empty_corpus_returns_no_chunks(spark, sample_data, tmp_path):
    packed_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, sample_data, lambda _name, _rows: [])
    )
    assert packed_df.isEmpty() and {"doc_id", "sequence_id", "offset", "ids"} <= set(
        packed_df.columns
    )
