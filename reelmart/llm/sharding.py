"""Shards of equal bytes that are compact in the documents' metadata, with built-in functions only.

The shards are the leaves of a k-d tree. Each node is split along the dimension in which its documents lie furthest
apart, at the exact median by bytes (``cuts``). All nodes of a level are split by the same passes over a narrow table
of coordinates. A reader who wants one language, source or length can then skip most shards.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from reelmart.functions.constants import constant_array
from reelmart.functions.values import unique_column_name
from reelmart.llm.cuts import KEY_BITS, Boundary, find_boundaries
from reelmart.operators.skew import salted_join
from reelmart.scratch import materialize, staging

# A split key is the coordinate, scaled to the node's extent, followed by the bits of a hash that breaks ties.
COORDINATE_BITS = 22
TIE_BITS = KEY_BITS - COORDINATE_BITS
# Slots are numbered in runs of about this many bytes, so that no task sorts a whole shard.
RUN_BYTES = 64 << 20
MIN_RUNS = 256


@dataclass(frozen=True)
class _Split:
    """The node whose first shard is ``first`` sends its rows from ``(key, tie)`` on to the shards from ``middle``."""

    first: int
    middle: int
    end: int
    dimension: int
    origin: float
    extent: float
    key: int = 2**KEY_BITS
    tie: int = 0


def stored_size(text: Column | str) -> Column:
    """The bytes of a text in UTF-8 (none for null), plus one for a separator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    *,
    shards: int | None = None,
    target_bytes: int | None = None,
    size: Column | None = None,
    group: Column | str | None = None,
    slack: float = 0.1,
) -> DataFrame:
    """Add ``shard``, from 0, and ``slot``, the row's place in its shard, from 0 and without gaps.

    Give the number of ``shards``, or the ``target_bytes`` at which splitting stops. A node with an odd number of
    shards is split beside the median, in proportion. ``size`` defaults to the ``stored_size`` of ``text``.

    Numeric ``dimensions`` are measured against their range in the corpus; null, NaN and infinite values lie at its
    low end. Values of other types, null included, are placed by their hash. The first of equally wide dimensions wins.

    Rows with the same ``group`` value, such as a hash of the text, take the metadata of one of them and stay
    together. A group is divided only where keeping it whole would miss a median by more than ``slack`` shards.
    Repeated rows always stay together and get consecutive slots. Null ids are allowed. With too few rows some shards
    stay empty, and an empty table gives no rows. A text is never cut, so one that is larger than a shard overfills its
    own. The result does not depend on the order or partitioning of the rows.
    """
    if (
        (shards is None) == (target_bytes is None)
        or (shards or target_bytes or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "Give at least one dimension, and a positive number for either shards or target_bytes"
        )
    point = unique_column_name(docs, "point")
    rows = _with_tree_point(
        docs, point, dimensions, stored_size("text") if size is None else size, group
    )
    with staging(docs.sparkSession, "sharding") as stage:
        points = stage(rows.select(F.col(point).alias("point")))
        if shards is None:
            shards = max(
                1,
                math.ceil(
                    (points.agg(F.sum("point.size")).first()[0] or 0) / target_bytes
                ),
            )
        levels, total = _build_tree(points, len(dimensions), shards, slack)
        runs = max(MIN_RUNS, math.ceil(total / shards / RUN_BYTES))
        run_sizes = (
            _route_to_nodes(points, "point", levels)
            .groupBy(_run("point", runs).alias("run"))
            .count()
        )
        before = F.sum("count").over(
            Window.partitionBy("run.shard").orderBy("run")
        ) - F.col("count")
        run_starts = materialize(run_sizes.select("run", before.alias("start")))

    run = unique_column_name(rows, "run")
    start = unique_column_name(rows, "start")
    placed = (
        _route_to_nodes(rows, point, levels)
        .withColumn(run, _run(point, runs))
        .join(run_starts.toDF(run, start), run)
    )
    slot = (
        F.col(start)
        + F.row_number().over(Window.partitionBy(run).orderBy(f"{point}.tie"))
        - 1
    )
    return placed.withColumns({"shard": F.col(run)["shard"], "slot": slot}).drop(
        point, run, start
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write the result of ``assign_shards`` to a new folder, as Parquet with a subfolder per shard.

    Many tasks write one shard. Its files, in order of their names, hold its rows in order of their slots.
    """
    in_order = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    in_order.write.parquet(folder, partitionBy="shard")


def _with_tree_point(
    docs: DataFrame,
    name: str,
    dimensions: Sequence[Column | str],
    size: Column,
    group: Column | str | None,
) -> DataFrame:
    """Add all that the tree knows of a row: its ``place``, ``size``, hashes of its ``group`` and of itself."""
    place = F.array(*(_coordinate(docs, dimension) for dimension in dimensions))
    own_hash = F.xxhash64("doc_id", size, place)
    point = F.struct(
        place.alias("place"),
        F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
        (own_hash if group is None else F.xxhash64(group)).alias("group"),
        F.shiftrightunsigned(own_hash, 64 - KEY_BITS).alias("tie"),
        F.lit(0).alias("node"),
    )
    if group is None:
        return docs.withColumn(name, point)
    key = unique_column_name(docs, "group")
    shared = unique_column_name(docs, "shared_place")
    rows = materialize(docs.withColumn(name, point)).withColumn(
        key, F.col(name)["group"]
    )
    places = rows.groupBy(key).agg(
        F.min_by(f"{name}.place", f"{name}.tie").alias(shared)
    )
    rows = salted_join(rows, places, key, spread=f"{name}.tie")
    return rows.withColumn(name, F.col(name).withField("place", F.col(shared))).drop(
        key, shared
    )


def _coordinate(docs: DataFrame, dimension: Column | str) -> Column:
    value = F.col(dimension) if isinstance(dimension, str) else dimension
    if not isinstance(docs.select(value).schema[0].dataType, NumericType):
        return F.xxhash64(value).cast("double")
    # Halving keeps the difference of any two finite values finite.
    return F.when(F.abs(value.cast("double")) < math.inf, value.cast("double") / 2)


def _build_tree(
    points: DataFrame, dimensions: int, shards: int, slack: float
) -> tuple[list[list[_Split]], int]:
    """The splits of each level, and the total size. A node is named by the first of its shards."""
    levels: list[list[_Split]] = []
    ends, corpus_extents, total = {0: shards}, None, 0
    while True:
        placed = _route_to_nodes(points, "point", levels)
        splits, medians = [], []
        for node, size, origins, extents in _bounding_boxes(placed, dimensions):
            if corpus_extents is None:
                corpus_extents, total = extents, size
            if (count := ends[node] - node) > 1:
                widest = max(
                    range(dimensions),
                    key=lambda d: extents[d] / (corpus_extents[d] or 1),
                )
                splits.append(
                    _Split(
                        node,
                        node + count // 2,
                        ends[node],
                        widest,
                        origins[widest],
                        extents[widest],
                    )
                )
                medians.append(Boundary(node, size * (count // 2) / count))
        if splits:
            levels.append(
                _resolve_split_points(placed, splits, medians, slack * total / shards)
            )
        for split in splits:
            ends |= {split.first: split.middle, split.middle: split.end}
        if all(split.end - split.first == 2 for split in splits):
            return levels, total


def _bounding_boxes(
    points: DataFrame, dimensions: int
) -> list[tuple[int, int, list[float], list[float]]]:
    coordinates = [F.col("point.place")[number] for number in range(dimensions)]
    origins = F.array(*(F.coalesce(F.min(value), F.lit(0.0)) for value in coordinates))
    extents = F.array(
        *(F.coalesce(F.max(value) - F.min(value), F.lit(0.0)) for value in coordinates)
    )
    return (
        points.groupBy("point.node")
        .agg(F.sum("point.size"), origins, extents)
        .collect()
    )


def _resolve_split_points(
    points: DataFrame,
    splits: list[_Split],
    medians: list[Boundary],
    allowed_miss: float,
) -> list[_Split]:
    """Complete the splits. Where a median lies deep inside one group, the search goes on among that group's rows."""
    keyed = _with_split(points, "point", splits, "split").select(
        F.col("point.node").alias("group"),
        _split_key("point", "split").alias("key"),
        "point.tie",
        F.col("point.size").alias("weight"),
    )
    found = {boundary.group: boundary for boundary in find_boundaries(keyed, medians)}
    cuts = {node: {"key": boundary.cut} for node, boundary in found.items()}
    if heavy := {
        node: boundary
        for node, boundary in found.items()
        if boundary.miss > allowed_miss
    }:
        heavy_keys = [
            heavy[node].low if node in heavy else None for node in range(max(heavy) + 1)
        ]
        inside = keyed.filter(
            F.col("key") == F.get(constant_array(heavy_keys, "long"), "group")
        )
        searches = [
            Boundary(node, boundary.goal, before=boundary.before)
            for node, boundary in heavy.items()
        ]
        for boundary in find_boundaries(
            inside.withColumn("key", F.col("tie")), searches
        ):
            cuts[boundary.group] = {
                "key": heavy[boundary.group].low,
                "tie": boundary.cut,
            }
    return [replace(split, **cuts[split.first]) for split in splits]


def _with_split(
    rows: DataFrame, point: str, splits: Sequence[_Split], name: str
) -> DataFrame:
    """Add the split of each row's node, or null. As a generator it keeps each level's expression apart."""
    by_node = {split.first: vars(split) for split in splits}
    fields = "struct<middle: int, dimension: int, origin: double, extent: double, key: long, tie: long>"
    table = constant_array(
        [by_node.get(node) for node in range(max(by_node) + 1)], fields
    )
    return rows.withColumn(name, F.explode(F.array(F.get(table, F.col(point)["node"]))))


def _split_key(point: str, split: str) -> Column:
    share = f"coalesce(try_divide(get({point}.place, {split}.dimension) - {split}.origin, {split}.extent), 0D)"
    tie_breaker = f"shiftrightunsigned({point}.group, {64 - TIE_BITS})"
    return F.expr(
        f"shiftleft(bigint({share} * {2**COORDINATE_BITS - 1}), {TIE_BITS}) + {tie_breaker}"
    )


def _route_to_nodes(
    rows: DataFrame, point: str, levels: Sequence[Sequence[_Split]]
) -> DataFrame:
    """Move each row's ``node`` down through the levels."""
    name = unique_column_name(rows, "split")
    own = F.col(point)
    split = F.col(name)
    key = _split_key(point, name)
    goes_right = (key > split["key"]) | (
        (key == split["key"]) & (own["tie"] >= split["tie"])
    )
    moved = own.withField(
        "node", F.when(goes_right, split["middle"]).otherwise(own["node"])
    )
    for splits in levels:
        rows = (
            _with_split(rows, point, splits, name).withColumn(point, moved).drop(name)
        )
    return rows


def _run(point: str, runs: int) -> Column:
    return F.struct(
        F.col(point)["node"].alias("shard"),
        F.pmod(F.col(point)["tie"], F.lit(runs)).alias("number"),
    )
