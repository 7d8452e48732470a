"""Queries that run each corpus operator on its full input table with production parameters.

Each query takes `(spark, data_dir)`, where `data_dir` contains the `documents`, `pages`, `embeddings`, `labels` and
`benchmark` Parquet tables. Queries return digests instead of large outputs; the underlying operators return the full
texts, ids and spans.
"""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm import (
    decontamination,
    html_extraction,
    knn,
    licenses,
    packing,
    simhash,
    substrings,
    warc,
)
from waybill.llm.bpe import ByteBpe
from waybill.llm.license_templates import BASE_PHRASES
from waybill.llm.token_counts import UnigramVocabulary, count_tokens
from waybill.llm.toxicity import ToxicityTagger
from waybill.operators.skew import repartition_small_input
from waybill.sources.tables import table_path
from waybill.storage import materialize, new_work_folder

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
REPEAT_WINDOW = 35
BENCHMARK_WINDOW = 10
TOXICITY_THRESHOLD = 0.5
SEQUENCE_CAPACITY = packing.Capacity(tokens=2048, documents=256)
NEIGHBOURS = 20
# Sampling stride for query vectors, and the scale factor used to quantize vector components.
QUERY_STRIDE = 20
QUANTIZATION = 64


def reference_sql(query: str) -> str:
    """Load the reference DuckDB SQL for a query. Only available for queries that can be expressed in SQL."""
    return (resources.files(__package__) / "sql" / f"{query}.sql").read_text(
        encoding="utf-8"
    )


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a corpus table."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are excluded from training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit_toxicity_tagger(docs: DataFrame, data_dir: str) -> ToxicityTagger:
    """Fit the toxicity tagger on the training split."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return ToxicityTagger.from_documents(
        docs, labels.filter(~is_held_out(F.col("doc_id")))
    )


def benchmark_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word n-grams of all benchmark items."""
    return decontamination.benchmark_windows(
        read_corpus_table(spark, data_dir, "benchmark"), BENCHMARK_WINDOW
    )


def sequence_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces that each fit in a sequence, and add a CRC-32 checksum of their token ids."""
    tokenizer = ByteBpe.from_file(_tokenizer_path(tokenizer_dir, "byte_bpe_50k.json"))
    return packing.token_pieces(
        docs, tokenizer, SEQUENCE_CAPACITY.longest_piece
    ).withColumn("ids_crc32", F.crc32("ids"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing navigation, ads, comments and markup."""
    classifier = html_extraction.train_classifier(
        html_extraction.example_training_blocks(spark)
    )
    pages = html_extraction.extract_main_text(
        repartition_small_input(read_corpus_table(spark, data_dir, "pages")), classifier
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each piece with its sequence id and offset."""
    return packing.pack(
        sequence_pieces(_read_documents(spark, data_dir), tokenizer_dir).drop("ids"),
        SEQUENCE_CAPACITY,
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its connected component of near-duplicates."""
    groups = simhash.near_duplicate_groups(
        _read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, using a tagger trained on 80% of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return (
        fit_toxicity_tagger(docs, data_dir)
        .tag(repartition_small_input(docs))
        .select(
            "doc_id",
            is_held_out(F.col("doc_id")).alias("held_out"),
            "score",
            (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
            "toxic_spans",
        )
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the contaminated words and leaked benchmark items in each document."""
    overlap_df = decontamination.find_contamination(
        _read_documents(spark, data_dir), benchmark_patterns(spark, data_dir)
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's most likely segmentation under the 32k SentencePiece vocabulary."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        _tokenizer_path(tokenizer_dir, "piece_bpe_32k.model")
    )
    counts_df = count_tokens(_read_documents(spark, data_dir), vocabulary)
    return counts_df.select("doc_id", "n_pretokens", "n_tokens", "log_probability")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by quantized inner product, excluding self-matches."""

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * QUANTIZATION
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", F.transform("embedding", quantize).alias("embedding")
    )
    return knn.top_k(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors, NEIGHBOURS
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 35-word window that is duplicated in the corpus and return a digest of the remaining words."""
    deduplicated_df = substrings.remove_repeats(
        _read_documents(spark, data_dir), REPEAT_WINDOW
    )
    normalized_text = F.trim(
        F.regexp_replace("kept_text", r"[\x09-\x0D]\s*+| \s++", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licences referenced or quoted in each document. The score is the maximum template coverage."""

    def join_distinct_labels(labels_column: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels_column)), ",")

    scanned_df = licenses.scan_licenses(_read_documents(spark, data_dir))
    base_matches = F.filter(
        "licenses", lambda span: span["template"] < len(BASE_PHRASES)
    )
    return scanned_df.select(
        "doc_id", "n_words", "licenses", base_matches.alias("base")
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        join_distinct_labels("base.label").alias("base_labels"),
        join_distinct_labels("licenses.label").alias("labels"),
        F.coalesce(F.array_max("licenses.coverage"), F.lit(0.0)).alias("score"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with payload deduplication, then read them back and return record metadata."""
    archive_dir = f"{out or new_work_folder(spark, 'crawl')}/archives"
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    payload_columns = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = materialize(
        warc.read_archives(spark, archive_dir)
        .withColumns(payload_columns)
        .drop("payload", "url", "date")
    )
    if corrupt_record := warc.get_quarantined_rows(records).first():
        raise OSError(
            f"{corrupt_record.archive} is damaged at byte {corrupt_record.offset}: {corrupt_record.problem}"
        )
    is_revisit = F.col("record_type") == "revisit"
    return warc.resolve_revisits(records, ["page_id", *payload_columns]).select(
        "page_id",
        *[
            F.when(is_revisit, F.col("original")[name])
            .otherwise(F.col(name))
            .alias(name)
            for name in payload_columns
        ],
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
