"""Exact Jaccard verification of candidate groups, run in bounded-size tiles that emit spanning trees."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    mode,
    octet_length,
    pmod,
    sequence,
    size,
    struct,
    when,
)

from mastwatch.llm.components import connected_components, roots
from mastwatch.llm.frames import Columns, for_each_group, settle
from mastwatch.llm.repeats import Entries, make_entries, find_duplicate_entries
from mastwatch.llm.words import (
    lengths_to_offsets,
    from_binary_array,
    concat_ranges,
    slices,
    segment_sums,
)

_ELEMENTS_PER_BLOCK = 250_000
# Second-pass blocks scale the row limit by this factor and the element limit by half of it.
_SECOND_PASS_GROWTH = 8
_ELEMENTS_PER_TASK = 2**24
_SETS_PER_BATCH = 1024
_COLUMNS_PER_BATCH = 2048


@dataclass(frozen=True)
class JaccardVerifier:
    """Finds the `sets` (`owner` and packed `shingles`) with a Jaccard similarity of at least `percent` %."""

    sets: DataFrame
    percent: int
    block_rows: int

    def components(self, members: DataFrame) -> DataFrame:
        """Return the connected components formed by all similar pairs within each candidate group.

        `members` has `group`, `owner` and `size` columns. A large group is first compared block by block, with the
        group's leader added to every block, which connects true near-duplicates in linear time. Groups that still
        span several components, such as pages sharing a template, get a second pass.
        """
        num_rows, num_elements = members.agg(
            count("*"), coalesce(F.sum("size"), lit(0))
        ).first()
        groups = members.groupBy("group").agg(
            self._blocks(lit(True)).alias("blocks"),
            F.min("owner").alias("leader"),
            count("*").alias("members"),
        )
        members = _join_totals(members, groups.filter("members > 1"), num_rows)
        all_blocks = sequence(lit(0).cast("long"), col("blocks") - 1)
        assigned_blocks = when(col("owner") == col("leader"), all_blocks).otherwise(
            array(pmod("owner", "blocks"))
        )
        first_pass_tiles = members.select(
            "owner", "group", explode(assigned_blocks).alias("block")
        ).selectExpr("*", "block AS other")
        labels = connected_components(
            self._links(first_pass_tiles, num_elements), num_rows
        )
        multi_block_members = members.filter("blocks > 1")
        if multi_block_members.isEmpty():
            return labels

        labels = settle(labels, num_rows)
        multi_block_members = multi_block_members.join(
            labels.toDF("owner", "component"), "owner", "left"
        ).select(
            "group", "owner", "size", coalesce("component", "owner").alias("component")
        )
        group_stats = multi_block_members.groupBy("group").agg(
            F.min("size").alias("smallest"),
            (F.min("component") < F.max("component")).alias("is_in_pieces"),
        )
        unresolved = _join_totals(
            multi_block_members, group_stats.filter("is_in_pieces"), num_rows
        )
        if unresolved.isEmpty():
            return labels
        tiles = settle(
            self._second_tiles(
                _merge_overlapping_groups(
                    self._hopeful(unresolved, num_rows), num_rows
                ),
                num_rows,
            ),
            num_rows,
        )
        edges = self._links(tiles, tiles.agg(F.sum("size")).first()[0] or 0)
        return connected_components(edges.union(labels), num_rows)

    def _blocks(self, condition: Column, growth_factor: int = 1) -> Column:
        """Return an aggregate expression for the number of blocks needed by the sets matching `condition`."""
        num_rows = count_if(condition)
        num_elements = F.sum(when(condition, col("size")))
        blocks_needed = greatest(
            num_rows / (growth_factor * self.block_rows),
            num_elements / (max(1, growth_factor // 2) * _ELEMENTS_PER_BLOCK),
        )
        return least(ceil(blocks_needed), num_rows)

    def _hopeful(self, members: DataFrame, num_rows: int) -> DataFrame:
        """Prune sets with too many unique elements to match even the `smallest` set in their group."""

        def generate_entries(batch: pa.RecordBatch) -> Iterator[Entries]:
            for chunk in (batch[row_slice] for row_slice in slices(batch["shingles"])):
                elements, sizes = _unpack_hashes(chunk["shingles"])
                yield make_entries(
                    elements,
                    np.repeat(chunk["owner"].to_numpy(), sizes),
                    np.zeros_like(elements),
                )

        sets = settle(self.sets.join(members.select("owner").distinct(), "owner"))
        num_elements = sets.agg(F.sum(octet_length("shingles"))).first()[0] // 8
        shared_entries = find_duplicate_entries(
            sets, generate_entries, num_elements, copies_count=False
        )
        with_shared_counts = members.join(
            shared_entries.select("owner", size("keys").cast("long").alias("shared")),
            "owner",
        )
        can_match = (
            f"{100 + self.percent} * shared >= {self.percent} * (size + smallest)"
        )
        candidates = with_shared_counts.filter(
            f"{can_match} AND 100 * shared >= {self.percent} * size"
        )
        return settle(
            candidates.select("group", "owner", "size", "component"), num_rows
        )

    def _second_tiles(self, members: DataFrame, num_rows: int) -> DataFrame:
        """Build second-pass tiles, pairing each block outside a group's largest component with every block once.

        Blocks inside the largest component are already connected, so they are not paired with each other.
        """
        component_sizes = members.groupBy("group", "component").count()
        largest_components = component_sizes.groupBy("group").agg(
            F.max(struct("count", "component"))["component"].alias("main")
        )
        members = _join_totals(members, largest_components, num_rows)
        is_outside = col("component") != col("main")
        block_counts = members.groupBy("group").agg(
            self._blocks(is_outside, _SECOND_PASS_GROWTH).alias("outer"),
            self._blocks(~is_outside, _SECOND_PASS_GROWTH).alias("inner"),
        )
        num_outer = col("outer")
        num_inner = col("inner")
        block = when(is_outside, pmod("owner", num_outer)).otherwise(
            num_outer + pmod("owner", num_inner)
        )
        other_blocks = sequence(
            lit(0), when(is_outside, num_outer + num_inner).otherwise(num_outer) - 1
        )
        return _join_totals(members, block_counts.filter("outer > 0"), num_rows).select(
            "owner",
            "size",
            "group",
            block.alias("block"),
            explode(other_blocks).alias("other"),
        )

    def _links(self, tiles: DataFrame, num_elements: int) -> DataFrame:
        """Return spanning-tree edges for the matches between each `block` and `other`, which may be the same block."""
        percent = self.percent

        def compare_tile(tile: pa.RecordBatch) -> Columns | None:
            owners = tile["owner"].to_numpy()
            blocks = tile["block"].to_numpy()
            block_indices = [
                np.flatnonzero(blocks == block)
                for block in {tile["low"][0].as_py(), tile["high"][0].as_py()}
            ]
            root_indices = find_component_roots(
                *_unpack_hashes(tile["shingles"]), block_indices, percent
            )
            is_non_root = root_indices != np.arange(len(owners))
            return (
                {"a": owners[root_indices[is_non_root]], "b": owners[is_non_root]}
                if is_non_root.any()
                else None
            )

        keyed_tiles = tiles.withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        with_shingles = keyed_tiles.join(self.sets, "owner")
        num_tasks = num_elements // _ELEMENTS_PER_TASK
        return for_each_group(
            with_shingles,
            ["group", "low", "high"],
            compare_tile,
            "a long, b long",
            num_tasks,
        )


def find_component_roots(
    elements: np.ndarray,
    sizes: np.ndarray,
    block_indices: list[np.ndarray],
    percent: int,
) -> np.ndarray:
    """Return the lowest set index in each set's connected component.

    `block_indices` holds the set indices of either one block, which is compared with itself, or two blocks, which are
    compared with each other.
    """
    _, columns, frequencies = np.unique(
        elements, return_inverse=True, return_counts=True
    )
    is_shared = frequencies[columns] > 1
    columns, shared_counts = columns[is_shared], segment_sums(
        is_shared, lengths_to_offsets(sizes)
    )
    offsets = lengths_to_offsets(shared_counts)
    root_indices = np.arange(len(sizes))

    def iter_batches(
        indices: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        candidates = indices[100 * shared_counts[indices] >= percent * sizes[indices]]
        for rows in np.split(
            candidates, range(_SETS_PER_BATCH, len(candidates), _SETS_PER_BATCH)
        ):
            yield rows, np.repeat(np.arange(len(rows)), shared_counts[rows]), columns[
                concat_ranges(offsets[rows], shared_counts[rows])
            ]

    batch_pairs = (
        product(*map(iter_batches, block_indices))
        if len(block_indices) > 1
        else combinations_with_replacement(iter_batches(*block_indices), 2)
    )
    for left, right in batch_pairs:
        thresholds = percent * (sizes[left[0], None] + sizes[right[0]])
        left_matches, right_matches = np.nonzero(
            (100 + percent) * _intersection_counts(left, right, len(frequencies))
            >= thresholds
        )
        root_indices = roots(
            len(sizes),
            root_indices[left[0][left_matches]],
            root_indices[right[0][right_matches]],
        )[root_indices]
    return root_indices


def _intersection_counts(
    left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...], num_columns: int
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying 0/1 matrices over the columns present in both batches."""
    in_both = (np.bincount(left[2], minlength=num_columns) > 0) & (
        np.bincount(right[2], minlength=num_columns) > 0
    )
    column_map = np.where(in_both, np.cumsum(in_both) - 1, -1)
    num_shared = int(in_both.sum())
    intersections = np.zeros((len(left[0]), len(right[0])), np.int64)
    for start in range(0, num_shared, _COLUMNS_PER_BATCH):
        matrices = []
        for rows, row_indices, columns in (left, right):
            matrices.append(
                np.zeros(
                    (len(rows), min(_COLUMNS_PER_BATCH, num_shared - start)), np.float32
                )
            )
            column_indices = column_map[columns] - start
            in_range = (column_indices >= 0) & (column_indices < _COLUMNS_PER_BATCH)
            matrices[-1][row_indices[in_range], column_indices[in_range]] = 1
        intersections += (matrices[0] @ matrices[1].T).astype(np.int64)
    return intersections


def _merge_overlapping_groups(members: DataFrame, num_rows: int) -> DataFrame:
    """Merge each group into the one that is the largest group for most of its members.

    Pages built from one template share many signatures and would otherwise be compared once per signature. Groups
    are merged only if the result has no more pairs to compare than the separate groups have in total.
    """
    with_group_size = _join_totals(
        members, members.groupBy("group").agg(count("*").alias("members")), num_rows
    )
    largest_groups = with_group_size.groupBy("owner").agg(
        max_by("group", struct("members", "group")).alias("home")
    )
    merge_targets = (
        with_group_size.join(largest_groups, "owner")
        .groupBy("group")
        .agg(mode("home", deterministic=True).alias("pool"))
    )
    with_target = _join_totals(with_group_size, merge_targets, num_rows)
    should_merge = F.pow(count_distinct("owner"), 2) <= F.sum(
        col("members").cast("double")
    )
    with_merge_flag = _join_totals(
        with_target,
        with_target.groupBy("pool").agg(should_merge.alias("pays")),
        num_rows,
    )
    return settle(
        with_merge_flag.selectExpr(
            "IF(pays, pool, group) AS group", "owner", "size", "component"
        ).distinct(),
        num_rows,
    )


def _join_totals(df: DataFrame, totals: DataFrame, num_rows: int) -> DataFrame:
    """Join on the first column of `totals`. Spark only splits a skewed join key if the aggregate is checkpointed."""
    return settle(df.join(settle(totals, num_rows), totals.columns[0]), num_rows)


def _unpack_hashes(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = from_binary_array(packed.cast(pa.large_binary()))
    return data.view(np.uint64), np.diff(offsets) // 8
