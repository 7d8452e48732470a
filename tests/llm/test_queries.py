"""Test each query on the sample tables plus edge-case rows, against reference SQL, brute force or held-out labels."""

import hashlib
import html
import math
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tests.llm import support
from tests.support.compare import Tables, assert_rows
from waybill.llm import queries
from waybill.llm.license_templates import BASE_PHRASES
from waybill.sources.tables import table_path

# Synthetic test rows. Omitted columns are null.
PASSAGE = support.random_text(1, 40)
EDGE_CASE_TEXTS = [text for _, text in support.EDGE_CASE_ROWS]
EDGE_CASE_TEXTS += [f" \ta\x0b b\u00a0c {PASSAGE}\r\n\x1c d ", PASSAGE]
EDGE_CASE_TEXTS += ["cc by nc CC-BY-NC, Under the MIT license <|endoftext|>"]
EDGE_CASE_VECTORS = [
    None,
    [0.5] * 64,
    [0.5] * 64,
    [math.nan] * 64,
    [math.inf] * 64,
    [None] * 64,
    [-1e-9] * 64,
    [0.0] * 64,
]
EDGE_CASE_PAGES = [None, "", None, *[f"<article><p>{PASSAGE}&nbsp;&lt;</article>"] * 3]
ODD_ROWS = {
    "documents": [
        {"doc_id": -i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS, 1)
    ],
    "pages": [
        {"page_id": -i, "html": page} for i, page in enumerate(EDGE_CASE_PAGES, 1)
    ],
    "embeddings": [
        {"vec_id": -20 * i, "embedding": vector}
        for i, vector in enumerate(EDGE_CASE_VECTORS, 1)
    ],
    "labels": [{"doc_id": -1, "toxic": 1}, {"doc_id": -2}],
    "benchmark": [
        {"item_id": -1},
        {"item_id": -2, "text": "..."},
        {"item_id": -3, "text": "There twice"},
    ],
}


@pytest.fixture(scope="module")
def sample(sample, tmp_path_factory):
    sf_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in ODD_ROWS.items():
        source = sample.arrow(name)
        pq.write_table(
            pa.concat_tables([source, pa.Table.from_pylist(rows, source.schema)]),
            table_path(sf_dir, name),
        )
    return Tables(sf_dir)


@pytest.fixture(scope="module")
def texts(sample):
    return {row["doc_id"]: row["text"] or "" for row in sample.rows("documents")}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "query, name",
    [(queries.archived_pages, "pages"), (queries.nearest_vectors, "embeddings")],
)
def test_query_matches_reference_sql(spark, sample, query, name):
    assert_rows(
        query(spark, sample.folder),
        sample.sql(queries.reference_sql(query.__name__), [name]),
    )


def test_page_main_texts(spark, sample):
    expected = []
    for page in sample.rows("pages"):
        article = "".join(
            re.findall("<article>(.*)</article>", page["html"] or "", re.DOTALL)
        )
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append(
            {
                "page_id": page["page_id"],
                "url": page["url"],
                "text": text,
                "n_chars": len(text),
            }
        )
    assert_rows(queries.page_main_texts(spark, sample.folder), expected)


def test_packed_pieces(spark, sample, texts, tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    ids = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for doc_id, text in texts.items()
    }
    pieces = queries.packed_pieces(spark, sample.folder).collect()
    n_tokens = sum(map(len, ids.values()))
    assert sum(piece.length for piece in pieces) == n_tokens
    assert all(
        piece.ids_crc32 == zlib.crc32(ids[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )
    sequences = support.sequence_lengths(pieces)
    assert max(map(sum, sequences)) <= 2048
    assert len(sequences) <= 1.02 * math.ceil(n_tokens / 2048)


def test_near_duplicate_components(spark, sample, texts):
    fingerprints = {
        doc_id: support.reference_simhash(text) for doc_id, text in texts.items()
    }
    components = support.hamming_components(fingerprints.values(), 4)
    expected = [
        (
            doc_id,
            f"{bits:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in components[bits]
            ),
        )
        for doc_id, bits in fingerprints.items()
    ]
    assert_rows(queries.near_duplicate_components(spark, sample.folder), expected)


def test_toxicity_scores_on_held_out_labels(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    labels_df = queries.read_corpus_table(spark, sf_dir, "labels")
    scored = queries.toxicity_scores(spark, sf_dir).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    clean_preds, toxic_preds = (
        [row.predicted for row in scored if row.held_out and row.toxic == label]
        for label in (0, 1)
    )
    assert np.mean(clean_preds) < 0.005
    # About 5% of the documents labelled toxic contain no toxic words, which limits recall.
    assert np.mean(toxic_preds) > 0.92


def test_held_out_labels_do_not_affect_scores(spark, sample, tmp_path):
    labels_df = queries.read_corpus_table(spark, sample.folder, "labels")
    flipped_df = labels_df.selectExpr(
        "doc_id", "if(crc32(binary(string(doc_id))) % 5 = 0, 1 - toxic, toxic) AS toxic"
    )
    flipped_df.write.parquet(table_path(tmp_path, "labels"))
    queries.read_corpus_table(spark, sample.folder, "documents").write.parquet(
        table_path(tmp_path, "documents")
    )
    assert_rows(
        queries.toxicity_scores(spark, str(tmp_path)),
        queries.toxicity_scores(spark, sample.folder).collect(),
    )


def test_benchmark_overlap(spark, sample, texts):
    items = [(row["item_id"], row["text"]) for row in sample.rows("benchmark")]
    expected = [
        (
            doc_id,
            n_words,
            len(hit_positions),
            len(item_ids),
            sha256(",".join(item_ids)),
            bool(hit_positions),
        )
        for doc_id, (n_words, hit_positions, item_ids) in zip(
            texts, support.reference_contamination(texts.values(), items, 10)
        )
    ]
    assert_rows(queries.benchmark_overlap(spark, sample.folder), expected)


def test_unigram_token_counts_approximate_sentencepiece(
    spark, sample, texts, tokenizer_dir
):
    model = sentencepiece.SentencePieceProcessor(
        model_file=str(tokenizer_dir / "piece_bpe_32k.model")
    )
    counts = {
        row.doc_id: row.n_tokens
        for row in queries.unigram_token_counts(spark, sample.folder).collect()
    }
    assert counts.keys() == texts.keys()
    assert sum(counts.values()) == pytest.approx(
        sum(len(model.encode(text)) for text in texts.values()), rel=0.06
    )


def test_repeated_passages(spark, sample, texts):
    word_counts = [len(support.split_words(text)) for text in texts.values()]
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(retained_words),
            sha256(" ".join(retained_words)),
        )
        for doc_id, n_words, retained_words in zip(
            texts, word_counts, support.remove_repeated_windows(texts.values(), 35)
        )
    ]
    assert_rows(queries.repeated_passages(spark, sample.folder), expected)


def test_license_findings(spark, sample, texts):
    actual = queries.license_findings(spark, sample.folder).collect()
    assert len(actual) == len(texts)
    for row in actual:
        words = support.plain_words(texts[row.doc_id])
        matches = [
            (start, label)
            for label, phrase, _ in BASE_PHRASES
            for start, window in enumerate(
                support.sliding_windows(words, len(phrase.split()))
            )
            if " ".join(window) == phrase
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        first = min(starts, default=None)
        last = max(starts, default=None)
        assert row[1:6] == (len(words), len(matches), first, last, ",".join(labels))
        assert set(labels) <= set(row.labels.split(","))
        assert (row.score > 0) == bool(row.labels)


def test_empty_tables_produce_empty_results(spark, sample, tmp_path, tokenizer_dir):
    for name in ODD_ROWS:
        pq.write_table(sample.arrow(name)[:0], table_path(tmp_path, name))
    all_queries = [
        queries.page_main_texts,
        queries.packed_pieces,
        queries.near_duplicate_components,
        queries.toxicity_scores,
    ]
    all_queries += [
        queries.benchmark_overlap,
        queries.unigram_token_counts,
        queries.nearest_vectors,
    ]
    all_queries += [
        queries.repeated_passages,
        queries.license_findings,
        queries.archived_pages,
    ]
    assert not any(query(spark, str(tmp_path)).collect() for query in all_queries)
