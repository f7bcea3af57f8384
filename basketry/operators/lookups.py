"""Keyed access paths: lookups by key, embedding matches, SQL over tables.

Lookups are plain filters; served from a table stored with
:func:`basketry.sources.write_clustered`, an equality filter on the
clustering key is pushed to the Parquet reader and skips files and row
groups whose key range cannot match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def lookup_by_key(df: DataFrame, key: str, value) -> DataFrame:
    """Rows whose ``key`` equals ``value`` exactly."""
    return df.where(F.col(key) == F.lit(value))


def rows_with_array_member(df: DataFrame, array_field: str, value) -> DataFrame:
    """Whole rows whose array column (or array-of-struct field path) holds ``value``.

    ``array_field`` is e.g. ``"items.product_id"``; each qualifying row
    appears once however many elements match.
    """
    return df.where(F.array_contains(F.col(array_field), F.lit(value)))


def lookup_embed(
    left: DataFrame, right: DataFrame, local_key: str, foreign_key: str, name: str
) -> DataFrame:
    """Each left row gains an array ``name`` of the right rows whose key matches.

    Unmatched left rows get an empty array, never null.  Right rows are
    grouped by key first (one row per key), so the join sees one row per
    key on that side; the embedded arrays are as large as the matches, by
    definition.
    """
    fields = [c for c in right.columns]
    grouped = right.groupBy(F.col(foreign_key).alias("_embed_key")).agg(
        F.collect_list(F.struct(*fields)).alias(name)
    )
    element_type = grouped.schema[name].dataType
    joined = left.join(grouped, left[local_key] == grouped["_embed_key"], "left").drop("_embed_key")
    return joined.withColumn(name, F.coalesce(F.col(name), F.array().cast(element_type)))


def sql_over_views(spark: SparkSession, tables: dict[str, DataFrame], query: str) -> DataFrame:
    """Run Spark SQL that names the given DataFrames as ``{name}`` placeholders.

    The frames are bound to the statement itself rather than registered as
    session-wide temporary views, so concurrent jobs cannot clash on names.
    """
    return spark.sql(query, **tables)
