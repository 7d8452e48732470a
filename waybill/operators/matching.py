"""Match records on blind indexes. Only `build_blind_indexes` handles plaintext identifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.columns import named
from waybill.functions.crypto import blind_index
from waybill.functions.text import is_not_blank
from waybill.keys import Keyring
from waybill.operators.graph import connected_components
from waybill.operators.skew import lookup_join, materialize_if_large

_INDEX_KEY = ["column_name", "blind_index"]


def build_blind_indexes(
    df: DataFrame,
    id_columns: Sequence[str],
    value_columns: Sequence[str],
    keys: Keyring,
) -> DataFrame:
    """Unpivot `value_columns` to one row per non-blank value, with `id_columns`, column_name and blind_index."""
    unpivoted_df = df.unpivot(
        list(id_columns), list(value_columns), "column_name", "value"
    ).filter(is_not_blank("value"))
    index_expr = blind_index(
        F.col("value"), keys.index_pads(df.sparkSession), F.col("column_name")
    )
    # The index is never null here. Coalesce marks it non-nullable so later joins don't rehash values for a null check.
    return unpivoted_df.select(
        *id_columns,
        "column_name",
        F.coalesce(index_expr, F.lit("")).alias("blind_index"),
    )


def find_shared_values(indexes_df: DataFrame, id_column: str) -> DataFrame:
    """Return blind indexes shared by multiple records, with holders (count), first_<id_column> and last_<id_column>."""
    index_stats_df = indexes_df.groupBy(*_INDEX_KEY).agg(
        F.count("*").alias("holders"),
        F.min(id_column).alias(f"first_{id_column}"),
        F.max(id_column).alias(f"last_{id_column}"),
    )
    return index_stats_df.filter(F.col("holders") > 1)


def check_ownership(
    claims_df: DataFrame, ownership_df: DataFrame, owner_column: str
) -> DataFrame:
    """Check each claimed value, such as an invoice's bank account, against its known owners.

    Both inputs need `blind_index` and `owner_column`. Adds holders, first_holder_id and verdict: 'own' if the claimant
    owns the value, 'other' if only others do, otherwise 'unknown'. Values with multiple owners do not duplicate claims.
    """
    claims_df = materialize_if_large(claims_df)
    index_owners_df = materialize_if_large(
        ownership_df.filter(named(owner_column).isNotNull())
        .select("blind_index", owner_column)
        .distinct()
    )
    index_stats_df = index_owners_df.groupBy("blind_index").agg(
        F.count("*").alias("holders"), F.min(owner_column).alias("first_holder_id")
    )
    joined_df = lookup_join(claims_df, index_stats_df, ["blind_index"])
    joined_df = lookup_join(
        joined_df,
        index_owners_df.withColumn("_own", F.lit(True)),
        index_owners_df.columns,
        keys_like=claims_df,
    )
    ownership_status = (
        F.when(F.col("_own"), "own")
        .when(F.col("holders") > 0, "other")
        .otherwise("unknown")
    )
    return joined_df.withColumns(
        {"holders": F.coalesce("holders", F.lit(0)), "verdict": ownership_status}
    ).drop("_own")


def cluster_records(
    records_df: DataFrame,
    indexes_df: DataFrame,
    id_column: str,
    recency_column: str,
    max_frequency: int,
) -> DataFrame:
    """Cluster records transitively by shared values, returning `id_column`, cluster_id, cluster_size and survivor_id.

    Values in more than `max_frequency` records are ignored as placeholders, such as 'n/a'. Records sharing a value
    link only to the one with the lowest ID, avoiding pairwise edges. The survivor has the highest `recency_column`.
    """
    indexes_df = materialize_if_large(indexes_df)
    shared_values_df = find_shared_values(indexes_df, id_column).filter(
        F.col("holders") <= max_frequency
    )
    edges_df = lookup_join(indexes_df, shared_values_df, _INDEX_KEY, "inner").select(
        id_column, f"first_{id_column}"
    )
    components_df = connected_components(edges_df).toDF(id_column, "cluster_id")
    members_df = records_df.select(id_column, recency_column).join(
        components_df, id_column
    )
    cluster_stats_df = members_df.groupBy("cluster_id").agg(
        F.count("*").alias("size"),
        F.max_by(id_column, recency_column).alias("survivor"),
    )
    clustered_df = lookup_join(components_df, cluster_stats_df, ["cluster_id"], "inner")
    return (
        records_df.select(id_column)
        .join(clustered_df, id_column, "left")
        .select(
            id_column,
            F.coalesce("cluster_id", named(id_column)).alias("cluster_id"),
            F.coalesce("size", F.lit(1)).alias("cluster_size"),
            F.coalesce("survivor", named(id_column)).alias("survivor_id"),
        )
    )
