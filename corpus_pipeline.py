"""Turn a table of documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `documents`, `labels` and `benchmark` Parquet tables,
and processes the full output of the previous stage. All but the last return exactly their input columns, regardless of
column names. Null text is treated as empty, long text is never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm import decontamination, packing, queries, simhash, substrings
from waybill.operators.skew import repartition_small_input
from waybill.storage import ScratchTables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity tagger trained on the labelled subset. Keep all if none are labelled toxic."""
    return queries.fit_toxicity_tagger(docs, sf_dir).drop_toxic(
        repartition_small_input(docs), queries.TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest id. Texts with no words form a single group."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages and update `n_chars`. Drop a document only if this removes all of its words.

    Documents with no repeated passages are returned unchanged.
    """
    wrapped_df = docs.select("doc_id", "text", F.struct("*").alias("original"))
    deduped_df = substrings.remove_repeats(wrapped_df, queries.REPEAT_WINDOW)
    updated_doc = F.col("original").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField(
            "n_chars", F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    output_doc = F.when(F.col("n_removed") > 0, updated_doc).otherwise(
        F.col("original")
    )
    # Avoid a filter: Spark would push it below the projection and run passage removal twice for every text.
    return deduped_df.select(
        F.inline(
            F.when(F.expr("n_removed = 0 OR n_removed < n_words"), F.array(output_doc))
        )
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontamination.drop_contaminated(
        docs, queries.benchmark_patterns(spark, sf_dir)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each piece of token ids to a sequence, ready for `packing.assemble_sequences`."""
    return packing.pack(queries.sequence_pieces(docs), queries.SEQUENCE_CAPACITY)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result to the shared directory as Parquet and reading it back."""
    scratch = ScratchTables()
    docs = source_df = queries.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        input_df = docs
        docs = scratch.store(stage(spark, docs, sf_dir))
        if input_df is not source_df:
            scratch.discard(input_df)
    return docs
