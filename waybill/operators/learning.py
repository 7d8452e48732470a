"""Lightweight models trained on past loads and reviews. Scores are advisory only; no job depends on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.literals import create_local_df
from waybill.operators.skew import lookup_join
from waybill.storage import materialize_with_metric

_HASHED_FEATURES = 1 << 14
_OPTIMIZER_STEPS = 25
# Smoothing pseudocount that down-weights rare tokens.
_TOKEN_PRIOR_WEIGHT = 5
# Noise floor for a label's relative frequency per token, since mislabelled rows alone can produce this much.
_NOISE_FRACTION = 0.01


def magnitude_bucket(number: Column, steps_per_decade: int = 2) -> Column:
    """Bucket a number by sign and order of magnitude. Zero, NaN and each infinity get their own bucket."""
    value = number.cast("double")
    magnitude = F.floor(F.log10(F.abs(value)) * steps_per_decade)
    is_finite_nonzero = (value != 0) & (F.abs(value) < float("inf"))
    return F.when(
        is_finite_nonzero, F.concat_ws("e", F.signum(value), magnitude)
    ).otherwise((value + 0.0).cast("string"))


def with_probability(
    df: DataFrame, features: Sequence[Column], label: Column, output_col: str
) -> DataFrame:
    """Fit a logistic regression on rows with a non-null `label` and add every row's probability as `output_col`.

    All features are categorical, with null as its own category. Feature hashing keeps the model size fixed and handles
    unseen values. Identical examples are merged into one weighted row, so optimizer iterations scan only the aggregate.
    """
    terms = [
        F.xxhash64(F.lit(index), feature) for index, feature in enumerate(features)
    ]
    examples = df.filter(label.isNotNull()).groupBy(
        F.array(*terms).alias("terms"), label.cast("int").alias("label")
    )
    metrics = F.struct(
        F.sum("count").alias("seen"),
        F.sum(F.col("count") * F.col("label")).alias("positives"),
    )
    examples, (total, positives) = materialize_with_metric(
        examples.count().sortWithinPartitions("terms", "label"), metrics
    )
    if not total or positives in (0, total):
        return df.withColumn(
            output_col, F.lit(((positives or 0) + 1) / ((total or 0) + 2))
        )

    vectors = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_HASHED_FEATURES
    ).transform(examples)
    # A standard normal prior on each weight (L2 regularization) shrinks rare categories and weakens with more data.
    reg_params = {"regParam": 1 / total, "standardization": False}
    model = LogisticRegression(
        weightCol="count", maxIter=_OPTIMIZER_STEPS, **reg_params
    ).fit(vectors)
    # HashingTF and `hash` use the same Murmur3 hash, so rows are scored in generated code without building vectors.
    weights = create_local_df(
        df.sparkSession, [(model.coefficients.toArray(),)], "weights array<double>"
    ).scalar()
    margin = sum(
        (F.get(weights, F.pmod(F.hash(term), _HASHED_FEATURES)) for term in terms),
        F.lit(model.intercept),
    )
    return df.withColumn(output_col, 1 / (1 + F.exp(-margin)))


def _tokenize(name: Column) -> Column:
    """Return the distinct word unigrams and bigrams of a lower-cased name."""
    words = F.regexp_extract_all(name, F.lit(r"\p{L}+"), 0)
    bigrams = F.zip_with(
        words,
        F.array_prepend(words, ""),
        lambda word, prev_word: F.concat_ws(" ", prev_word, word),
    )
    return F.array_union(words, bigrams)


def with_predicted_label(
    df: DataFrame, text_col: str, label: Column, output_col: str
) -> DataFrame:
    """Predict every row's label from a name such as OLD_BNK_CTRY, training on rows with a non-null `label`.

    A label's score is the sum of its log relative frequencies for the name's tokens, which favours labels supported
    by several tokens. Names with no informative token get the most common label. The model is a DataFrame, so it
    scales to any number of tokens and labels. Frequencies at or below the noise floor have zero weight and are
    dropped, leaving fewer than 1 / _NOISE_FRACTION rows per token.
    """
    count = F.sum("count").alias("count")
    normalized = df.withColumn("_name", F.lower(text_col))
    examples = (
        normalized.filter(label.isNotNull())
        .groupBy("_name", label.alias("label"))
        .count()
    )
    token = F.explode(_tokenize(F.col("_name"))).alias("token")
    cooccurrences = (
        examples.select(token, "label", "count").groupBy("token", "label").agg(count)
    )
    token_counts = cooccurrences.groupBy("token").agg(F.sum("count").alias("sightings"))
    smoothed_freq = F.col("count") / (F.col("sightings") + _TOKEN_PRIOR_WEIGHT)
    # Integer sums do not depend on evaluation order, which keeps tie-breaking deterministic.
    weight = (F.log(smoothed_freq / _NOISE_FRACTION) * 1e9).cast("bigint").alias("vote")
    weights = (
        lookup_join(cooccurrences, token_counts, ["token"], "inner")
        .select("token", "label", weight)
        .filter("vote > 0")
    )

    weighted_tokens = lookup_join(
        normalized.select("_name").distinct().select("_name", token),
        weights,
        ["token"],
        "inner",
    )
    scores = weighted_tokens.groupBy("_name", "label").agg(F.sum("vote").alias("score"))
    predictions = scores.groupBy("_name").agg(
        F.max_by("label", F.struct("score", "label")).alias(output_col)
    )
    default_label = (
        examples.groupBy("label")
        .agg(count)
        .agg(F.max_by("label", F.struct("count", "label")))
        .scalar()
    )
    return (
        lookup_join(normalized, predictions, ["_name"])
        .withColumn(output_col, F.coalesce(output_col, default_label))
        .drop("_name")
    )
