"""Fuzzy matching and entity resolution for station names."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    length,
    levenshtein,
    lit,
    regexp_replace,
    size,
    struct,
    substring_index,
    trim,
    when,
    xxhash64,
)

from airshed.functions.geo import has_valid_position
from airshed.functions.text import ascii_lower
from airshed.operators.components import connected_components
from airshed.operators.groups import MAX_ROWS_PER_TASK, repartition_by_keys
from airshed.operators.joins import join_lookup
from airshed.schemas import CITY_KEYS, POSITION_COLUMNS, STATION_KEYS
from airshed.storage.scratch import materialise

MAX_EDIT_DISTANCE = 2
_NUM_CHUNKS = 16
# Buckets with at most this many reference names are compared exhaustively.
_SMALL_BUCKET_SIZE = 8


def normalise_name(name_col: str) -> Column:
    """Strip the agency suffix, spaces and commas from a station name and lowercase its ASCII letters."""
    return ascii_lower(regexp_replace(substring_index(name_col, " - ", 1), "[ ,]", ""))


def match_station_names(registry: DataFrame, readings: DataFrame) -> DataFrame:
    """Match each registry station to the live station in its city with the closest normalised name, within two edits.

    Ties prefer an exact match, then the lexicographically smallest name. ``live_station`` is null if nothing matches.
    """
    registry_names = registry.select(*CITY_KEYS, "station_location").dropna().distinct()
    registry_names = registry_names.withColumn(
        "plain", normalise_name("station_location")
    )
    live_names = materialise(
        readings.select(*STATION_KEYS)
        .dropna()
        .distinct()
        .withColumn("plain", normalise_name("station"))
    )
    join_keys = [*CITY_KEYS, "plain"]
    live_lookup = live_names.groupBy(*join_keys).agg(F.min("station").alias("station"))
    unmatched_names = (
        registry_names.join(live_lookup, join_keys, "left_anti")
        .select(*join_keys)
        .distinct()
    )
    best_matches = live_lookup.withColumn("edit_distance", lit(0)).unionByName(
        find_similar_names(materialise(unmatched_names), live_lookup)
        .groupBy(*join_keys)
        .agg(F.min(struct("edit_distance", "station")).alias("best"))
        .select(*join_keys, "best.*")
    )
    exact_lookup = live_names.selectExpr(
        *CITY_KEYS, "station AS station_location", "station AS identical"
    )
    return (
        registry_names.join(exact_lookup, [*CITY_KEYS, "station_location"], "left")
        .join(best_matches, join_keys, "left")
        .select(
            *CITY_KEYS,
            "station_location",
            coalesce("identical", "station").alias("live_station"),
            "edit_distance",
        )
    )


def find_similar_names(query_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Find reference stations within two edits of each normalised query name (``plain``).

    The result may omit some matches, but always includes the best one by edit distance and then station name.
    """
    distance = levenshtein("plain", "known", MAX_EDIT_DISTANCE).alias("edit_distance")
    return (
        find_candidate_names(query_df, reference_df)
        .select(*CITY_KEYS, "plain", "station", distance)
        .filter("edit_distance >= 0")
    )


def find_candidate_names(query_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Generate a bounded set of candidate reference names in the same city for each normalised query name.

    Each reference name is split into 16 chunks, of which two edits can affect at most two. It is therefore
    indexed under one blocking key per pair of chunks: the remainder of the name with that pair removed.
    Query names look up the same keys, allowing each removed chunk to be one character longer or shorter.
    This finds every match without a per-city cross join, using a fixed number of keys for any name length.

    Names that differ only by a number share a blocking key. Such oversized buckets are re-indexed by every
    possible edit of the two chunks. Names sharing an edit key are equally close, so only the
    lexicographically smallest is kept as a candidate.
    """
    bucket_keys = [*CITY_KEYS, "remainder"]
    reference_hashes, reference_hash_count = _add_remainder_hashes(
        reference_df.join(query_df, list(CITY_KEYS), "left_semi"), [0]
    )
    reference_hashes = materialise(reference_hashes)
    query_hashes, query_hash_count = _add_remainder_hashes(query_df, [-1, 0, 1])
    bucket_sizes = (
        repartition_by_keys(reference_hashes, bucket_keys, reference_hash_count)
        .groupBy(*bucket_keys)
        .agg(count("*").alias("names"), F.max(size("places")).alias("places"))
    )
    oversized_buckets = materialise(
        bucket_sizes.filter(
            f"names > greatest({_SMALL_BUCKET_SIZE}, pow(places, 2))"
        ).select(*bucket_keys)
    )

    def join_oversized_buckets(names: DataFrame, how: str) -> DataFrame:
        return join_lookup(
            names, oversized_buckets, bucket_keys, spread_by=["plain"], how=how
        )

    small_bucket_names = join_oversized_buckets(
        reference_hashes, "left_anti"
    ).selectExpr(*bucket_keys, "plain AS known", "station")
    bucket_matches = _sort_merge_join(
        query_hashes,
        small_bucket_names,
        bucket_keys,
        query_hash_count + reference_hash_count,
    )
    candidates = bucket_matches.select(*CITY_KEYS, "plain", "known", "station")
    if not oversized_buckets.isEmpty():
        edit_keys = [*CITY_KEYS, "edited"]
        reference_edits, reference_edit_count = _add_edit_hashes(
            join_oversized_buckets(reference_hashes, "left_semi")
        )
        query_edits, query_edit_count = _add_edit_hashes(
            join_oversized_buckets(query_hashes, "left_semi")
        )
        best_per_edit = (
            repartition_by_keys(reference_edits, edit_keys, reference_edit_count)
            .groupBy(*edit_keys, length("plain"))
            .agg(expr("min(struct(station, plain)) AS best"))
        )
        edit_matches = _sort_merge_join(
            query_edits,
            best_per_edit,
            edit_keys,
            query_edit_count + reference_edit_count,
        )
        candidates = candidates.union(
            edit_matches.select(*CITY_KEYS, "plain", "best.plain", "best.station")
        )
    return candidates.distinct()


def _sort_merge_join(
    left_df: DataFrame, right_df: DataFrame, keys: list[str], row_count: int
) -> DataFrame:
    """Sort-merge join on ``keys``, choosing the partition count from the combined ``row_count`` of both sides."""
    return repartition_by_keys(left_df, keys, row_count).join(
        repartition_by_keys(right_df, keys, row_count).hint("merge"), keys
    )


def _repartition_names(
    names: DataFrame, keys_per_name: Column
) -> tuple[DataFrame, int]:
    """Repartition names for the number of keys they will generate, and return them with that key count.

    Spark would otherwise size partitions from the small input, before it is exploded.
    """
    names = materialise(names)
    key_count = int(names.agg(F.sum(keys_per_name)).first()[0] or 1)
    return (
        names.repartition(
            math.ceil(key_count / MAX_ROWS_PER_TASK), *CITY_KEYS, "plain"
        ),
        key_count,
    )


def _add_remainder_hashes(
    names: DataFrame, length_deltas: list[int]
) -> tuple[DataFrame, int]:
    """Explode each name into ``remainder`` hashes of ``plain`` with chunks ``i`` and ``j`` removed.

    ``places`` holds the removed character positions. Also returns an upper bound on the output row count.
    """

    def chunk_start_sql(chunk: str) -> str:
        return (
            f"int((length(plain) - growth_i - growth_j) * ({chunk}) DIV {_NUM_CHUNKS})"
        )

    def positions_sql(start: str, end: str) -> str:
        return f"if({start} < {end}, sequence({start} + 1, {end}), array())"

    end_i = f"{chunk_start_sql('i + 1')} + growth_i"
    end_j = f"{chunk_start_sql('j + 1')} + growth_i + growth_j"
    middle_sql = f"substr(plain, {end_i} + 1, {chunk_start_sql('j')} - {chunk_start_sql('i + 1')})"
    names, key_count = _repartition_names(
        names, lit(math.comb(_NUM_CHUNKS, 2) * len(length_deltas) ** 2)
    )
    remainders = (
        names.withColumn("j", expr(f"explode(sequence(1, {_NUM_CHUNKS - 1}))"))
        .withColumn("i", expr("explode(sequence(0, j - 1))"))
        .withColumn("growth_i", explode(lit(length_deltas)))
        .withColumn("growth_j", explode(lit(length_deltas)))
        .selectExpr(
            *names.columns,
            f"xxhash64(left(plain, {chunk_start_sql('i')}), {middle_sql}, substr(plain, {end_j} + 1)) AS remainder",
            f"array_union({positions_sql(chunk_start_sql('i'), end_i)}, {positions_sql(chunk_start_sql('j') + ' + growth_i', end_j)}) AS places",
        )
        .distinct()
    )
    return remainders, key_count


def _add_edit_hashes(names: DataFrame) -> tuple[DataFrame, int]:
    """Explode each name into ``edited`` hashes of ``plain`` with up to two ``places`` deleted or masked.

    A space is a safe mask because normalised names never contain one. Also returns an upper bound on the
    output row count.
    """
    columns = [name for name in names.columns if name not in ("remainder", "places")]
    edits = names.groupBy(*columns).agg(
        array_distinct(flatten(collect_list("places"))).alias("places")
    )
    edits, key_count = _repartition_names(
        edits, 1 + 2 * F.pow(size("places"), MAX_EDIT_DISTANCE)
    )
    edits = edits.selectExpr("*", "plain AS edited", "length(plain) + 1 AS place")
    # Apply edits from right to left so deletions do not shift the remaining positions. Position 0 means no edit.
    next_edit_sql = """inline(array_append(flatten(transform(
        filter(places, at -> at BETWEEN 1 AND place - 1),
        at -> transform(array('', ' '), by -> struct(overlay(edited, by, at, 1) AS edited, at AS place))
    )), struct(edited, 0 AS place)))"""
    for _ in range(MAX_EDIT_DISTANCE):
        edits = edits.selectExpr(*columns, "places", next_edit_sql)
    return edits.select(*columns, xxhash64("edited").alias("edited")), key_count


def resolve_identities(readings: DataFrame) -> DataFrame:
    """Map each live station name to the ``canonical_station`` and ``name_count`` of its identity.

    Two names in a city are linked if they differ only in case and padding, or if both ever reported the
    same valid position. An identity is a connected component of these links. Names at one position are linked
    only to the smallest of them, which avoids a quadratic number of edges when many names share a position.
    """
    station_positions = materialise(
        readings.dropna(subset=list(CITY_KEYS))
        .filter("station != ''")
        .select(
            *STATION_KEYS,
            *(
                when(has_valid_position(), col(name)).alias(name)
                for name in POSITION_COLUMNS
            ),
        )
        .distinct()
        .withColumn(
            "node", struct(*CITY_KEYS, ascii_lower(trim("station")).alias("name"))
        )
    )
    site_keys = [*CITY_KEYS, *POSITION_COLUMNS]
    shared_sites = (
        station_positions.dropna(subset=list(POSITION_COLUMNS))
        .groupBy(*site_keys)
        .agg(F.min("node").alias("other"), F.max("node").alias("greatest"))
        .filter("other != greatest")
    )
    edges = join_lookup(
        station_positions, materialise(shared_sites), site_keys, spread_by=["station"]
    ).filter("node != other")

    names = materialise(
        station_positions.join(connected_components(edges), "node", "left")
        .selectExpr(*STATION_KEYS, "coalesce(component, node) AS component")
        .distinct()
    )
    identities = names.groupBy("component").agg(
        F.min("station").alias("canonical_station"), count("*").alias("name_count")
    )
    return join_lookup(
        names, materialise(identities), ["component"], spread_by=["station"]
    ).drop("component")
