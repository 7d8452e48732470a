"""Test the pipeline end to end on a corpus with one test case per stage. All texts are synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import EDGE_CASE_ROWS, corpus, random_text, sequence_lengths
from tests.support.compare import assert_rows, table
from waybill.sources.tables import table_path
from waybill.storage import materialize

DOCUMENTS_SCHEMA = "doc_id bigint, text string, n_chars bigint"
CLEAN = {doc_id: random_text(doc_id, 80) for doc_id in range(100)} | {
    100: random_text(100, 5000)
}
PASSAGE = random_text("passage", 50)
QUESTION = random_text("question", 20)
TOXIC = {
    doc_id: f"{random_text(doc_id, 30)} blorg {random_text(-doc_id - 1000, 30)}"
    for doc_id in range(200, 220)
}
NEAR_DUPLICATES = {300: CLEAN[0], 301: CLEAN[100].upper() + " one more"}
REPEATED_PASSAGES = {
    400: f"{random_text(400, 70)}\n{PASSAGE}",
    401: f"{PASSAGE} {random_text(401, 70)}",
    402: PASSAGE,
}
CONTAMINATED = {500: f"{random_text(500, 60)} {QUESTION}"}


def write_tables(spark, output_dir, rows):
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in CLEAN | TOXIC]
    tables = {
        "documents": corpus(
            spark,
            [(doc_id, text, text and len(text) or None) for doc_id, text in rows],
            DOCUMENTS_SCHEMA,
        ),
        "labels": table(spark, "doc_id bigint, toxic int", *labels),
        "benchmark": table(spark, "item_id bigint, text string", (1, QUESTION)),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(output_dir, name))


def test_each_stage_removes_only_expected_documents(spark, out, tokenizer_dir):
    write_tables(
        spark,
        out,
        [
            *(
                CLEAN | TOXIC | NEAR_DUPLICATES | REPEATED_PASSAGES | CONTAMINATED
            ).items(),
            *EDGE_CASE_ROWS,
        ],
    )
    docs = spark.read.parquet(table_path(out, "documents"))
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), removed_ids in zip(
        filters, [TOXIC, [*NEAR_DUPLICATES, 901, 902], [402], CONTAMINATED], strict=True
    ):
        input_df, docs = docs, materialize(stage(spark, docs, out))
        assert docs.dtypes == input_df.dtypes
        assert {row.doc_id for row in input_df.collect()} - {
            row.doc_id for row in docs.collect()
        } == set(removed_ids)

    retained_rows = [
        *CLEAN.items(),
        (400, f"{random_text(400, 70)}\n"),
        (401, random_text(401, 70)),
    ]
    retained_rows += [EDGE_CASE_ROWS[i] for i in (0, 3, 5, 6, 8)]
    expected = [
        (doc_id, text, text and len(text), "extra") for doc_id, text in retained_rows
    ]
    assert_rows(docs.select("doc_id", "text", "n_chars", "kept_text"), expected)

    pieces = pack(spark, docs, out).orderBy("piece").collect()
    assert max(map(sum, sequence_lengths(pieces))) <= 2048
    assert sum(piece.piece == 0 for piece in pieces) == len(retained_rows)
    ids = np.frombuffer(
        b"".join(piece.ids for piece in pieces if piece.doc_id == 100), "<u4"
    )
    assert (
        Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json")).decode(ids[:-1])
        == CLEAN[100]
    )


@pytest.mark.usefixtures("tokenizer_dir")
@pytest.mark.parametrize(
    "rows, pieces",
    [([], []), ([(1, None), (2, "")], [(1, 1)])],
    ids=["empty", "no text"],
)
def test_run_handles_input_without_text(spark, out, rows, pieces):
    write_tables(spark, out, rows)
    assert_rows(corpus_pipeline.run(spark, out).select("doc_id", "length"), pieces)
