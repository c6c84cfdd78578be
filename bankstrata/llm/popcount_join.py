"""Link 64-bit fingerprints within a small Hamming distance, using a range join on popcounts.

Each fingerprint is embedded as a point whose coordinates are the popcounts of its segments.
Flipping a bit moves the point by one, so the Manhattan distance between two points is a lower bound
on the Hamming distance between their fingerprints.

The points are bucketed into several grids. The axes are split into bands, and each grid has cells
that are unbounded along `max_distance` of the bands and one unit wide along the others. Points
within that Manhattan distance differ in at most that many bands, so they share a cell in some grid.
Pairs in a cell that pass the Manhattan bound are then verified by exact Hamming distance. There are
no false negatives.

A large cluster of near-duplicates produces oversized cells. In those, neighbours in sort order are
linked first, which connects most of the cluster in linear time. Pairs within that core component
add no connectivity, so only non-core members are then compared with the rest of their cell.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations, count
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankstrata.llm.batches import ship_code
from bankstrata.operators.graph import component_roots
from bankstrata.operators.joins import skew_join, key_hashes
from bankstrata.operators.keys import hot_keys
from bankstrata.scratch import materialise, materialise_counted

BITS = 64

# Shuffling a row takes about as long as this many comparisons.
_SHUFFLE_COST = 100
# Neighbours in sort order are compared in blocks of 2 ** 7 rows.
_STRETCH_BITS = 7


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    segments: int = 32,
    tile_rows: int = 1_024,
) -> DataFrame:
    """Return (`source`, `target`) edges spanning the connected components of similar fingerprints.

    Two fingerprints are similar if they differ in at most `max_distance` bits. `fingerprints` must
    be unique on `fingerprint`. Tasks return spanning forests rather than all pairs. Cells with more
    than `tile_rows` points are oversized, and are split by `tile_non_core_members`.
    """
    if segments not in (2, 4, 8, 16, 32) or not 0 <= max_distance < segments:
        raise ValueError(
            "segments must be a power of two from 2 to 32, and exceed max_distance"
        )
    point = embed(F.col("fingerprint"), segments).alias("point")
    points, num_points = materialise_counted(fingerprints.select("fingerprint", point))
    masks = np.array(
        choose_grid_masks(num_points, max_distance, segments), np.uint64
    ).view(np.int64)
    cells = points.withColumn("mask", F.explode(F.lit(masks))).select(
        F.xxhash64("mask", F.col("point").bitwiseAND(F.col("mask"))).alias("cell"),
        *points.columns,
    )
    cell_sizes = cells.groupBy("cell").count()
    oversized, num_oversized = materialise_counted(
        cell_sizes.filter(F.col("count") > tile_rows)
    )
    if not num_oversized:
        return _find_cell_edges(_partition_by_cell(_mark_non_core(cells)), max_distance)

    hot = key_hashes(hot_keys(oversized, ["cell"], "count"), ["cell"])
    small_cells, members = (
        skew_join(cells, oversized, ["cell"], how, hot) for how in ("anti", "semi")
    )
    members = materialise(members)
    roots = find_neighbour_roots(members, max_distance)
    tiles = tile_non_core_members(members, roots, tile_rows, hot)
    return _find_cell_edges(
        _partition_by_cell(_mark_non_core(small_cells).unionByName(tiles)), max_distance
    ).union(roots)


def find_neighbour_roots(members: DataFrame, max_distance: int) -> DataFrame:
    """Link sorted neighbours and return the component `root` of each fingerprint (`node`).

    Each cell sorts by its own bit rotation, so a fingerprint has different neighbours in each grid.
    """
    rotated = F.expr(
        "shiftleft(fingerprint, int(cell & 63)) | shiftrightunsigned(fingerprint, -int(cell & 63))"
    )
    sorted_members = _mark_non_core(members.sort("cell", rotated))
    block_id = F.shiftright(F.monotonically_increasing_id(), _STRETCH_BITS)
    return component_roots(
        _find_cell_edges(sorted_members.withColumn("cell", block_id), max_distance)
    )


def tile_non_core_members(
    members: DataFrame, roots: DataFrame, tile_rows: int, hot: Sequence[int] = ()
) -> DataFrame:
    """Split cells into tiles of about `tile_rows` rows, covering every pair with a non-core member.

    A cell's core is its largest set of members with the same root. Core and non-core members are
    hashed into separate buckets, and each non-core bucket forms a tile with every other bucket.
    """
    with_roots = members.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
    with_roots = with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    core_size = F.max("count")
    cell_size = F.sum("count")
    component_sizes = with_roots.groupBy("cell", "root").count()
    plans = component_sizes.groupBy("cell").agg(
        F.max(F.struct("count", "root"))["root"].alias("core"),
        F.ceil(2 * core_size / tile_rows).alias("core_parts"),
        F.ceil(2 * (cell_size - core_size) / tile_rows).alias("stray_parts"),
    )
    cells_to_tile = materialise(plans.filter("stray_parts > 0"))
    with_plans = skew_join(with_roots, cells_to_tile, ["cell"], "inner", hot)

    # Non-core buckets are numbered from 0 up, and core buckets from -1 down.
    in_core = F.col("root") == F.col("core")
    member_hash = F.xxhash64("fingerprint")
    bucket = F.when(in_core, -1 - F.pmod(member_hash, "core_parts")).otherwise(
        F.pmod(member_hash, "stray_parts")
    )
    min_bucket = F.when(in_core, 0).otherwise(-F.col("core_parts"))
    tile_id = F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other"))
    return (
        with_plans.withColumn("own", bucket)
        .withColumn(
            "other", F.explode(F.sequence(min_bucket, F.col("stray_parts") - 1))
        )
        .filter("other != own")
        .select(tile_id.alias("cell"), "fingerprint", "point", in_core.alias("in_core"))
    )


def embed(fingerprint: Column, segments: int) -> Column:
    """Replace each segment of the fingerprint with its popcount, encoded in unary.

    In this encoding, the Manhattan distance between two points equals their Hamming distance.
    """
    width = BITS // segments
    segment_mask = F.lit((1 << width) - 1).cast("long")

    def encode_segment(start: int) -> Column:
        popcount = F.bit_count(
            F.shiftrightunsigned(fingerprint, start).bitwiseAND(segment_mask)
        )
        return F.shiftleft(
            F.call_function("shiftright", segment_mask, width - popcount), start
        )

    return reduce(
        lambda a, b: a.bitwiseOR(b), map(encode_segment, range(0, BITS, width))
    )


def choose_grid_masks(num_points: int, max_distance: int, segments: int) -> list[int]:
    """Return one bit mask per grid, selecting the bits of a point that form its cell key.

    More bands give more grids with smaller cells. The band count minimises the estimated cost for
    `num_points` uniformly distributed fingerprints; it does not affect which links are found.
    """
    width = BITS // segments
    collision_prob = comb(2 * width, width) / 4**width

    def estimate_cost(bands: int) -> float:
        cell_size = num_points * collision_prob ** (
            segments * (1 - max_distance / bands)
        )
        return comb(bands, max_distance) * (_SHUFFLE_COST + cell_size / 2)

    # Key cells on at least two bands where possible, as near-duplicates skew single-band keys.
    bands = min(range(min(max_distance + 2, segments), segments + 1), key=estimate_cost)
    axis_masks = [((1 << width) - 1) << start for start in range(0, BITS, width)]
    band_masks = [sum(axis_masks[band::bands]) for band in range(bands)]
    return [
        sum(key_bands) for key_bands in combinations(band_masks, bands - max_distance)
    ]


def _mark_non_core(cells: DataFrame) -> DataFrame:
    return cells.withColumn("in_core", F.lit(False))


def _partition_by_cell(cells: DataFrame) -> DataFrame:
    return cells.repartition("cell").sortWithinPartitions("cell", "in_core")


def _find_cell_edges(sorted_cells: DataFrame, max_distance: int) -> DataFrame:
    """Return spanning forests of the links that involve non-core members.

    Partitions must be sorted by cell, with core members last in each cell.
    """

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _iter_complete_cells(batches):
            yield pa.record_batch(
                _build_spanning_forest(rows, max_distance), ["source", "target"]
            )

    ship_code(sorted_cells.sparkSession)
    rows = sorted_cells.select(
        "cell", "fingerprint", "point", F.col("in_core").cast("long")
    )
    return rows.mapInArrow(find_edges, "source long, target long")


def _iter_complete_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted rows into columnar arrays so that no cell is split across batches."""
    buffered = np.empty((4, 0), np.int64)
    for batch in batches:
        rows = np.hstack([buffered, [column.to_numpy() for column in batch.columns]])
        last_cell_start = np.searchsorted(rows[0], rows[0, -1])
        yield rows[:, :last_cell_start]
        buffered = rows[:, last_cell_start:]
    yield buffered


def _build_spanning_forest(columns: np.ndarray, max_distance: int) -> list[np.ndarray]:
    """Pair each non-root fingerprint with the smallest in its component within these cells."""

    def filter_by_distance(
        words: np.ndarray, rows: np.ndarray, offset: int
    ) -> np.ndarray:
        diff_bits = (words[rows] ^ words[rows + offset]).view(np.uint64)
        return rows[np.bitwise_count(diff_bits) <= max_distance]

    cells, fingerprints, points, in_core = columns
    distinct, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    remaining_in_cell = (
        np.searchsorted(cells, cells, "right") - np.arange(len(cells)) - 1
    )
    rows = np.flatnonzero(in_core == 0)
    for offset in count(1):
        rows = rows[remaining_in_cell[rows] >= offset]
        if not len(rows):
            break
        matched = filter_by_distance(
            fingerprints, filter_by_distance(points, rows, offset), offset
        )
        roots = _union_pairs(roots, nodes[matched], nodes[matched + offset])
    non_root = roots != np.arange(len(roots))
    return [distinct[non_root], distinct[roots[non_root]]]


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge pairs with vectorised union-find, compressing paths so each node points at its root."""
    while (roots[left] != roots[right]).any():
        pair_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
