"""Tag toxic spans with a conditional random field (CRF), and score documents by its marginals.

The tagger is fitted on a bounded sample. Token labels come from annotated spans or, when only documents are labelled,
from a lexicon learned from those labels. Inference runs on full texts within each partition, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.columns import named
from waybill.llm.arrays import (
    changes,
    range_mask,
    flatten_struct_lists,
    runs,
    build_struct_lists,
)
from waybill.llm.crf import ChainCrf, Sequences
from waybill.llm.frames import with_struct_fields, text_chunks, make_text_udf
from waybill.llm.words import (
    ALPHANUMERIC,
    SPAN_FIELDS,
    HashIndex,
    TokenizedTexts,
    mix64,
    encode_utf8,
    window_hashes,
)

_RESULT_SCHEMA = (
    f"score double, toxic_spans array<struct<{SPAN_FIELDS}, probability: double>>"
)
_MODEL_SCHEMA = "features array<bigint>, parameters array<double>, least_tokens bigint"
_BATCH_BYTES = 1 << 17
_PREFIX_BYTES = (4, 5, 6, 7)
# Minimum toxic token count per feature type: the word, its prefixes, its length, and the previous and next words.
_MIN_SUPPORT = (1, *[2] * len(_PREFIX_BYTES), 5, 5, 5)
# Score only the top-k tokens. Over all tokens, small probabilities would accumulate in a long clean text.
_SCORED_TOKENS = 4
# Assumed ratio of a toxic word's probability in a toxic document to its probability in a clean one.
_LIFT = 50
# Near-duplicates are detected by sampling about one in eight five-word shingles.
_DEDUP_SHINGLE_SIZE = 5
_DEDUP_STRIDE = 8

# Returns the toxic token mask for a slice of the sample's rows.
_TagFunction = Callable[[TokenizedTexts, slice], np.ndarray]


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for the training sample, applied separately to the toxic and clean classes.

    Documents are sampled by hash. Those larger than a quarter of `text_bytes` are excluded.
    """

    documents: int = 3000
    text_bytes: int = 12 << 20


@dataclass(frozen=True)
class ToxicityTagger:
    """A fitted tagger. If its training sample had no toxic tokens, it scores every text near 0.

    `least_tokens` is the minimum toxic token count that best separated the sample's toxic and clean documents.
    """

    features: HashIndex
    crf: ChainCrf
    least_tokens: int

    @classmethod
    def from_spans(
        cls, labelled_df: DataFrame, limits: SampleLimits = SampleLimits()
    ) -> ToxicityTagger:
        """Fit on a `text` column and its toxic `spans`: structs of `start` and exclusive `end`, in code points.

        A token is toxic if it overlaps a span. Rows with a null text or null spans are ignored.
        """
        spans = F.filter("spans", lambda span: span["start"] < span["end"]).alias(
            "spans"
        )
        train_df = (
            labelled_df.select("text", spans)
            .dropna()
            .withColumn("toxic", F.size("spans") > 0)
        )
        return cls._fitted(
            _sample_per_class(train_df, "text", limits.documents),
            limits,
            _tags_by_spans,
        )

    @classmethod
    def from_documents(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        limits: SampleLimits = SampleLimits(),
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "toxic",
    ) -> ToxicityTagger:
        """Fit on the documents that `labels` mark as toxic (1) or clean (0).

        Null ids, labels and texts are ignored. Rows are deduplicated, and conflicting labels resolve to toxic.
        """
        doc_labels = labels.select(
            named(id_column).alias("id"),
            named(label_column).cast("boolean").alias("toxic"),
        )
        doc_labels = (
            doc_labels.dropna().groupBy("id").agg(F.max("toxic").alias("toxic"))
        )
        sampled_df = _sample_per_class(doc_labels, "id", limits.documents)
        texts = docs.select(
            named(id_column).alias("id"),
            named(text_column).cast("string").alias("text"),
        ).dropna()
        return cls._fitted(
            texts.join(F.broadcast(sampled_df), "id").drop("id").distinct(),
            limits,
            _tags_by_lexicon,
        )

    @classmethod
    def _fitted(
        cls,
        df: DataFrame,
        limits: SampleLimits,
        labelling: Callable[[pa.Table], _TagFunction],
    ) -> ToxicityTagger:
        """Fit in a single task, taking each class's rows in rank order up to the byte limit."""
        size = F.octet_length("text")
        window = (
            Window.partitionBy("toxic")
            .orderBy("rank", "text")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        cumulative_df = df.filter(size <= limits.text_bytes // 4).withColumn(
            "so_far", F.sum(size).over(window)
        )
        sample = cumulative_df.filter(F.col("so_far") <= limits.text_bytes)
        sample = sample.withColumns(
            {"text": F.make_valid_utf8("text"), "lot": F.xxhash64("rank", "text")}
        )
        models = (
            sample.coalesce(1)
            .mapInArrow(partial(_fit_sample, labelling), _MODEL_SCHEMA)
            .collect()
        )
        features, parameters, least_tokens = (
            models[0] if models else ([], ChainCrf.fit([], 0).parameters, 1)
        )
        features = HashIndex(np.array(features, np.int64).view(np.uint64))
        return cls(features, ChainCrf(np.array(parameters)), least_tokens)

    def tag(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add `score` (0 to 1) and `toxic_spans` columns, computed from the text alone.

        A span is a maximal run of tokens with marginals of at least 0.5, with its offsets and maximum marginal. The
        score is the probability that at least `least_tokens` of the top four tokens are toxic, assuming independence.

        A null text or one without words scores 0, and long texts are not truncated. Duplicate rows get identical
        results. Empty input gives empty output, and existing columns with the output names are overwritten.
        """
        return with_struct_fields(docs, self._result(text_column))

    def drop_toxic(
        self, docs: DataFrame, threshold: float = 0.5, text_column: str = "text"
    ) -> DataFrame:
        """Keep the rows that `tag` scores below the threshold, leaving their columns unchanged."""
        return docs.filter(self._result(text_column)["score"] < threshold)

    def _result(self, text_column: str) -> Column:
        tag_texts = partial(_tag_texts, self.features, self.crf, self.least_tokens)
        return make_text_udf(tag_texts, _RESULT_SCHEMA)(named(text_column))


def _tag_texts(
    features: HashIndex, crf: ChainCrf, least_tokens: int, texts: pa.Array
) -> list:
    tokens = _tokenize(texts)
    marginals = crf.marginals(_build_sequences(features, tokens))
    is_toxic = marginals >= 0.5
    rows, spans = tokens.spans(is_toxic)
    max_marginals = np.maximum.reduceat(marginals, runs(is_toxic, tokens.bounds)[0])
    scores = _tail_probabilities(marginals, tokens.bounds)[least_tokens - 1]
    # Round off floating-point noise, which depends on a text's position within its chunk.
    return [
        scores.round(12),
        build_struct_lists(
            len(texts), rows, **spans, probability=max_marginals.round(12)
        ),
    ]


def _tail_probabilities(marginals: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a matrix whose row `n` is each text's probability that more than `n` of its top-k tokens are toxic."""
    top_marginals = np.zeros((len(bounds) - 1, _SCORED_TOKENS))
    for row, text_marginals in zip(top_marginals, np.split(marginals, bounds[1:-1])):
        row[: len(text_marginals)] = np.sort(text_marginals)[-_SCORED_TOKENS:]
    tail_probs = np.zeros((_SCORED_TOKENS + 1, len(top_marginals)))
    tail_probs[0] = 1
    for marginal in top_marginals.T:
        tail_probs[1:] += marginal * (tail_probs[:-1] - tail_probs[1:])
    return tail_probs[1:]


def _sample_per_class(rows: DataFrame, column: str, max_rows: int) -> DataFrame:
    """Sample each class by lowest `rank`, a hash of `column`. Each task takes a local top-k before the merge."""
    ranked = rows.withColumn("rank", F.xxhash64(column))
    clean, toxic = (
        ranked.filter(F.col("toxic") == label).orderBy("rank").limit(max_rows)
        for label in (False, True)
    )
    return clean.union(toxic)


def _fit_sample(
    labelling: Callable[[pa.Table], _TagFunction], rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fit the CRF on a sample in hash order to mix the classes. Yield one model row, or none for an empty sample."""
    if not (batches := [batch for batch in rows if len(batch)]):
        return
    sample = pa.Table.from_batches(batches).sort_by("lot")
    texts = sample["text"].combine_chunks()
    tag_tokens = labelling(sample)

    def iter_batches() -> Iterator[tuple[TokenizedTexts, np.ndarray]]:
        for chunk in text_chunks(texts, _BATCH_BYTES):
            tokens = _tokenize(texts[chunk])
            yield tokens, tag_tokens(tokens, chunk)

    candidates = [
        [hashes[tags] for hashes in _feature_hashes(tokens)]
        for tokens, tags in iter_batches()
    ]
    selected = []
    for hash_batches, min_support in zip(zip(*candidates), _MIN_SUPPORT, strict=True):
        hashes, support = np.unique(np.concatenate(hash_batches), return_counts=True)
        selected.append(hashes[support >= min_support])
    features = HashIndex(np.concatenate(selected))
    examples = [
        (_build_sequences(features, tokens), tags) for tokens, tags in iter_batches()
    ]
    crf = ChainCrf.fit(examples, len(features.hashes))

    predictions = (
        np.hstack(
            [
                _tail_probabilities(crf.marginals(seqs), seqs.bounds)
                for seqs, _ in examples
            ]
        )
        >= 0.5
    )
    least_tokens = 1 + np.argmax(
        (predictions == sample["toxic"].to_numpy()).sum(axis=1)
    )
    model = {
        "features": features.hashes.view(np.int64),
        "parameters": crf.parameters,
        "least_tokens": least_tokens,
    }
    yield pa.RecordBatch.from_pylist([model])


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Lowercase and tokenize, also splitting on non-ASCII punctuation and spaces. Code point offsets are preserved."""
    normalized = pc.replace_substring_regex(
        texts, r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]", " "
    )
    return TokenizedTexts(encode_utf8(pc.utf8_lower(normalized)), ALPHANUMERIC)


def _feature_hashes(tokens: TokenizedTexts) -> Iterator[np.ndarray]:
    """Yield an array of per-token hashes for each feature type."""
    word, *prefixes = (tokens.hashes(size) for size in (None, *_PREFIX_BYTES))
    size = mix64((tokens.ends - tokens.starts).astype(np.uint64))
    is_first_token = changes(tokens.texts)
    prev_word = np.where(is_first_token, 0, np.roll(word, 1))
    next_word = np.roll(np.where(is_first_token, 0, word), -1)
    for feature_type, hashes in enumerate(
        [word, *prefixes, size, prev_word, next_word]
    ):
        yield mix64(hashes + np.uint64(feature_type))


def _build_sequences(features: HashIndex, tokens: TokenizedTexts) -> Sequences:
    positions, ids = zip(*map(features.find, _feature_hashes(tokens)))
    return Sequences(
        tokens.bounds,
        np.concatenate(positions, dtype=np.int32),
        np.concatenate(ids, dtype=np.int32),
    )


def _tags_by_spans(sample: pa.Table) -> _TagFunction:
    spans = sample["spans"].combine_chunks()

    def tag_tokens(tokens: TokenizedTexts, chunk: slice) -> np.ndarray:
        # A text has no more code points than bytes, so adding its byte offset keeps positions sorted across texts.
        indices = np.arange(len(tokens))
        sizes = np.diff(tokens.text_starts) - 1
        starts, ends = tokens.text_starts[tokens.texts] + np.array(
            tokens.characters(indices, indices)
        )
        rows, *span_bounds = flatten_struct_lists(spans[chunk], "start", "end")
        start, end = tokens.text_starts[rows] + np.clip(span_bounds, 0, sizes[rows])
        return range_mask(
            len(tokens),
            np.searchsorted(ends, start, "right"),
            np.searchsorted(starts, end),
        )

    return tag_tokens


def _tags_by_lexicon(sample: pa.Table) -> _TagFunction:
    is_toxic = sample["toxic"].to_numpy()
    lexicon = _build_toxic_lexicon(sample["text"].combine_chunks(), is_toxic)
    return (
        lambda tokens, chunk: lexicon.holds(tokens.hashes())
        & is_toxic[chunk][tokens.texts]
    )


def _build_toxic_lexicon(texts: pa.Array, is_toxic: np.ndarray) -> HashIndex:
    """Build an index of the words that are significantly overrepresented in toxic documents.

    A word with weak positive evidence is also included if it shares a prefix with others that jointly pass the test.
    """
    is_original = _non_duplicate_mask(texts)
    texts, is_toxic = texts.filter(is_original), is_toxic[is_original]
    chunk_stats = [
        _document_frequencies(_tokenize(texts[chunk]), is_toxic[chunk])
        for chunk in text_chunks(texts)
    ]
    if not chunk_stats:
        return HashIndex(np.empty(0, np.uint64))
    toxic_freq, total_freq, word_hashes, *prefixes = map(
        np.concatenate, zip(*chunk_stats)
    )
    vocabulary, first_indices, word_ids = np.unique(
        word_hashes, return_index=True, return_inverse=True
    )
    toxic_rate = (toxic_freq.sum() + 1) / (total_freq.sum() + 2)
    # Log-likelihood ratio of a word being toxic. The threshold corrects for multiple testing over the vocabulary.
    llr = np.bincount(
        word_ids,
        toxic_freq * np.log(_LIFT) - total_freq * np.log(1 + (_LIFT - 1) * toxic_rate),
    )
    threshold = np.log(len(vocabulary) + 1)
    is_significant = llr > threshold
    for prefix in prefixes:
        prefix_ids = np.unique(prefix[first_indices], return_inverse=True)[1]
        is_significant |= (llr > 0) & (
            np.bincount(prefix_ids, np.minimum(llr, threshold / 2))[prefix_ids]
            > threshold
        )
    return HashIndex(vocabulary[is_significant])


def _non_duplicate_mask(texts: pa.Array) -> np.ndarray:
    """Return a mask excluding near-duplicates, which would make every rare word in a toxic text look toxic."""
    shingles = [np.empty(0, np.uint64)]
    text_ids = [np.empty(0, np.int64)]
    for chunk in text_chunks(texts):
        tokens = _tokenize(texts[chunk])
        hashes = window_hashes(tokens.hashes(), _DEDUP_SHINGLE_SIZE)
        is_sampled = (hashes % _DEDUP_STRIDE == 0) & tokens.starts_window(
            _DEDUP_SHINGLE_SIZE
        )
        shingles.append(hashes[is_sampled])
        text_ids.append(chunk.start + tokens.texts[is_sampled])
    text_ids = np.concatenate(text_ids)
    first_text_ids = text_ids[np.unique(np.concatenate(shingles), return_index=True)[1]]
    return 2 * np.bincount(first_text_ids, minlength=len(texts)) >= np.bincount(
        text_ids, minlength=len(texts)
    )


def _document_frequencies(
    tokens: TokenizedTexts, is_toxic: np.ndarray
) -> list[np.ndarray]:
    """Return the toxic and total document frequencies, word hash and prefix hashes of each distinct word."""
    hashes = tokens.hashes()
    order = np.argsort(hashes, kind="stable")
    order = order[changes(hashes[order], tokens.texts[order])]
    group_starts = np.flatnonzero(changes(hashes[order]))
    toxic_mask = is_toxic[tokens.texts[order]]
    counts = [
        np.add.reduceat(mask, group_starts, dtype=np.int32)
        for mask in (toxic_mask, np.ones_like(toxic_mask))
    ]
    return [
        *counts,
        *(tokens.hashes(size)[order[group_starts]] for size in (None, *_PREFIX_BYTES)),
    ]
