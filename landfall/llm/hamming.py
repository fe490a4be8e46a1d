"""Exact nearest-neighbour search over binary codes, using incremental multi-index hashing.

Codes are split into ``m`` segments and indexed by each. A code within distance ``m * (r + 1) - 1`` of a
query differs from it by at most ``r`` bits in some segment. The radius ``r`` therefore grows by one per join, and
a query is finished once its k-th best distance is within that bound. See Norouzi, Punjani and Fleet, "Fast exact
search in Hamming space with multi-index hashing" (2014).
"""

from __future__ import annotations

import math
from itertools import count, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.operators.joins import union_by_name
from landfall.workspace import materialize, saved_steps

MAX_SEGMENT_BITS = 32


def sign_code(vector: Column | str) -> Column:
    """Quantize a vector to one bit per dimension, set where the value is positive; null for a null or empty vector.

    Null and NaN values map to 0, and the last byte is zero-padded.
    """

    def to_hex_digit(digit_index: Column) -> Column:
        values = [
            F.nanvl(F.get(vector, 4 * digit_index + bit), F.lit(0.0))
            for bit in range(4)
        ]
        return F.hex(
            sum(
                F.when(value > 0, 8 >> bit).otherwise(0)
                for bit, value in enumerate(values)
            )
        )

    digit_indices = F.sequence(
        F.lit(0), (2 * F.ceil(F.size(vector) / 8) - 1).cast("int")
    )
    return F.when(
        F.size(vector) > 0,
        F.unhex(F.array_join(F.transform(digit_indices, to_hex_digit), "")),
    )


def find_nearest_neighbors(
    items_df: DataFrame,
    queries_df: DataFrame,
    k: int = 10,
    *,
    segments: int | None = None,
) -> DataFrame:
    """Find the ``k`` nearest items for each query. Both inputs have an integer ``id`` and a binary ``code``.

    Returns ``query_id``, ``rank`` (1-based), ``neighbor_id`` and the Hamming ``distance``. Ties go to the
    smaller id, and a query that is also an item matches itself. ``segments`` only affects performance. By
    default, the number of possible values per segment is at most roughly the number of items.

    Codes must have the most common item code length. Rows with a different length, or a null id or code, are
    dropped. Rows are deduplicated, and other columns are ignored. With fewer than ``k`` items, all are returned.
    The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    items_df, queries_df = (
        df.select(F.col("id").cast("long"), "code").dropna()
        for df in (items_df, queries_df)
    )
    code_length = F.length("code")
    with saved_steps(items_df.sparkSession) as save:
        # Among items with the same code, only the k smallest ids can appear in a result.
        items_df = save(
            _top_k_per_key(
                items_df.filter(code_length > 0).distinct(), "code", ["id"], k
            )
        )
        length_counts_df = items_df.groupBy(code_length.alias("n_bytes")).agg(
            F.sum(F.size("best")).alias("count")
        )
        n_bytes, n_items = length_counts_df.orderBy(
            F.desc("count"), "n_bytes"
        ).first() or (1, 0)
        bounds = _segment_bounds(8 * n_bytes, n_items, segments)
        index_df = items_df.filter(code_length == n_bytes).select(
            _extract_segments(bounds).alias("parts"), F.col("best.id").alias("ids")
        )
        index_df = save(index_df).select(
            "*", F.posexplode("parts").alias("segment", "value")
        )

        queries_df = save(queries_df.filter(code_length == n_bytes).distinct())
        empty_neighbors = F.array().cast("array<struct<distance: int, id: bigint>>")
        pending_df, finished_dfs = (
            queries_df.select("code").distinct().withColumn("best", empty_neighbors),
            [],
        )
        for radius in count():
            previous_best_df = pending_df.select("code", F.inline_outer("best"))
            candidates_df = _search_at_radius(radius, pending_df, index_df, bounds, k)
            top_k_df = save(
                _top_k_per_key(
                    union_by_name(previous_best_df, candidates_df),
                    "code",
                    ["distance", "id"],
                    k,
                )
            )
            is_within_bound = _kth_distance(k) < len(bounds) * (radius + 1)
            is_done = F.coalesce(is_within_bound, F.lit(False)) | (
                F.size("best") == n_items
            )
            finished_dfs.append(top_k_df.filter(is_done))
            pending_df = top_k_df.filter(~is_done)
            if pending_df.isEmpty():
                break
        ranked_df = queries_df.join(union_by_name(*finished_dfs), "code").select(
            "id", F.posexplode("best").alias("at", "hit")
        )
        return materialize(
            ranked_df.select(
                F.col("id").alias("query_id"),
                (F.col("at") + 1).alias("rank"),
                F.col("hit.id").alias("neighbor_id"),
                "hit.distance",
            )
        )


def _segment_bounds(
    n_bits: int, n_items: int, segments: int | None
) -> list[tuple[int, int]]:
    target_segments = segments or math.ceil(n_bits / math.log2(max(n_items, 4)))
    n_segments = min(max(target_segments, math.ceil(n_bits / MAX_SEGMENT_BITS)), n_bits)
    return list(pairwise(n_bits * i // n_segments for i in range(n_segments + 1)))


def _extract_segments(bounds: list[tuple[int, int]]) -> Column:
    def extract_segment(start: int, end: int) -> Column:
        segment_bytes = F.substring("code", start // 8 + 1, (end + 7) // 8 - start // 8)
        value = F.conv(F.hex(segment_bytes), 16, 10).cast("long")
        return F.shiftright(value, -end % 8).bitwiseAND((1 << (end - start)) - 1)

    return F.array(*(extract_segment(start, end) for start, end in bounds))


def _search_at_radius(
    radius: int,
    pending_df: DataFrame,
    index_df: DataFrame,
    bounds: list[tuple[int, int]],
    k: int,
) -> DataFrame:
    """Return the items that first match at this radius and are no farther than the query's current k-th neighbour."""
    probes_df = pending_df.select(
        "code",
        _kth_distance(k).alias("worst"),
        _extract_segments(bounds).alias("wanted"),
    )
    n_partitions = pending_df.sparkSession.sparkContext.defaultParallelism
    probes_df = probes_df.select(
        "*", F.posexplode("wanted").alias("segment", "value")
    ).repartition(n_partitions)
    probes_df = probes_df.withColumn(
        "bit", F.lit([end - start for start, end in bounds])[F.col("segment")]
    )
    for _ in range(radius):
        probes_df = probes_df.filter("bit > 0").withColumn(
            "bit", F.explode(F.sequence(F.lit(0), F.col("bit") - 1))
        )
        probes_df = probes_df.withColumn("value", F.expr("value ^ shiftleft(1L, bit)"))
    segment_distances = [
        F.bit_count(F.col("wanted")[i].bitwiseXOR(F.col("parts")[i]))
        for i in range(len(bounds))
    ]
    closest_segment = F.coalesce(
        *(F.when(distance <= radius, i) for i, distance in enumerate(segment_distances))
    )
    is_new = (F.array_min(F.array(*segment_distances)) == radius) & (
        closest_segment == F.col("segment")
    )
    # Force a sort-merge join: Spark estimates the probes' size from the unexploded queries and would broadcast them.
    matches_df = probes_df.join(
        index_df.hint("merge"), ["segment", "value"]
    ).withColumn("distance", sum(segment_distances))
    matches_df = matches_df.filter(
        (F.col("worst").isNull() | (F.col("distance") <= F.col("worst"))) & is_new
    )
    return matches_df.select("code", "distance", F.explode("ids").alias("id"))


def _kth_distance(k: int) -> Column:
    return F.get("best", k - 1)["distance"]


def _top_k_per_key(df: DataFrame, key: str, order_cols: list[str], k: int) -> DataFrame:
    """Collect the ``k`` smallest entries with a non-null id per key. Spark prunes most others before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy(key).orderBy(*map(F.asc_nulls_last, order_cols))
    )
    entries = F.collect_list(F.when(F.col("id").isNotNull(), F.struct(*order_cols)))
    return (
        df.withColumn("rank", rank)
        .filter(F.col("rank") <= k)
        .groupBy(key)
        .agg(F.sort_array(entries).alias("best"))
    )
