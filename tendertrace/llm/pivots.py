"""Link 64-bit fingerprints within a Hamming distance threshold, using pivot distance tables.

By the triangle inequality, the difference between two fingerprints' distances to any pivot is a
lower bound on their distance to each other. A pair is pruned as soon as that bound exceeds the
threshold, and the exact Hamming distance is computed only for the remaining candidates.

A single table for the whole corpus would still have quadratically many pairs to prune, so fingerprints
are bucketed into cells. With the bits split into ``max_distance + 1`` bands, any matching pair agrees on
at least one full band and shares its cell. Oversized cells are recursively split on their varying bits
until each fits in a task. This bucketing produces no false negatives.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendertrace.execution import pin_as_table
from tendertrace.llm.expressions import let
from tendertrace.llm.tasks import prepare_session
from tendertrace.operators.joins import (
    anti_join,
    lookup,
    repartition_for_fanout,
    union_all,
)

PIVOTS = np.random.default_rng(0).integers(0, 2**64, size=32, dtype=np.uint64)
MAX_CELL_ROWS = 2048


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_cell_rows: int = MAX_CELL_ROWS
) -> DataFrame:
    """Return ``src``, ``dst`` edges that span the connected components of distinct ``fingerprint`` values.

    Each cell emits only a spanning forest, which avoids materializing every pair in a clique.
    """
    if max_cell_rows < 2**max_distance:
        raise ValueError(
            f"Cells must hold {2**max_distance} rows for a distance of {max_distance}."
        )
    prepare_session(fingerprints.sparkSession)
    n_bands = max_distance + 1
    band_masks = [
        sum(1 << bit for bit in range(band, 64, n_bands)) for band in range(n_bands)
    ]
    initial_masks = F.lit(np.array(band_masks, np.uint64).view(np.int64))
    pending = fingerprints.select(
        "fingerprint", F.lit(0).cast("long").alias("cell"), initial_masks.alias("hands")
    )

    finalized_dfs = []
    while True:
        banded = pending.select("fingerprint", "cell", F.explode("hands").alias("hand"))
        bucketed = banded.selectExpr(
            "xxhash64(cell, hand, fingerprint & hand) AS cell", "fingerprint"
        )
        oversized_cells = pin_as_table(
            bucketed.groupBy("cell")
            .agg(
                F.count("*").alias("size"),
                F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
            )
            .filter(F.col("size") > max_cell_rows)
            .select("cell", _split_bit_mask(F.col("varying"), n_bands).alias("hands"))
        )
        if oversized_cells.isEmpty():
            break
        finalized_dfs.append(anti_join(bucketed, oversized_cells, ["cell"]))
        pending = pin_as_table(lookup(bucketed, oversized_cells, ["cell"], "inner"))

    def emit_cell_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells, values in _rebatch_by_cell(batches):
            roots = values[
                _find_component_roots(cells, values.view(np.uint64), max_distance)
            ]
            yield pa.record_batch(
                {"src": roots[roots != values], "dst": values[roots != values]}
            )

    partitioned = repartition_for_fanout(
        union_all(*finalized_dfs, bucketed), ["cell"]
    ).sortWithinPartitions("cell", "fingerprint")
    return partitioned.mapInArrow(emit_cell_edges, "src long, dst long")


def _split_bit_mask(mask: Column, n_bands: int) -> Column:
    """Distribute the set bits of ``mask`` round-robin across ``n_bands`` masks."""
    set_bits = F.filter(
        F.expr("transform(sequence(0, 63), n -> shiftleft(1L, n))"),
        lambda bit: bit.bitwiseAND(mask) != 0,
    )

    def build_band_mask(bits: Column, band: int) -> Column:
        band_bits = F.filter(bits, lambda _, i: i % n_bands == band)
        return F.aggregate(
            band_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return let(
        set_bits,
        lambda bits: F.array(*(build_band_mask(bits, band) for band in range(n_bands))),
    )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Realign sorted batches to cell boundaries, yielding 2 x N arrays of cell ids and fingerprints."""
    buffer = np.zeros((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["cell"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        last_cell_start = np.searchsorted(buffer[0], buffer[0, -1])
        yield buffer[:, :last_cell_start]
        buffer = buffer[:, last_cell_start:]
    yield buffer


def _find_component_roots(
    cells: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the smallest row index in each row's connected component within its cell."""
    pivot_distances = np.stack(
        [np.bitwise_count(fingerprints ^ pivot) for pivot in PIVOTS]
    ).astype(np.int8)
    # Sort each cell by distance to the first pivot so the candidates it cannot prune are contiguous.
    order = np.lexsort((pivot_distances[0], cells))
    cells, pivot_distances, fingerprints = (
        cells[order],
        pivot_distances[:, order],
        fingerprints[order],
    )
    roots = np.arange(len(cells))
    active, offset = np.arange(len(cells)), 0
    while len(active):
        offset += 1
        active = active[active + offset < len(cells)]
        active = active[
            (cells[active] == cells[active + offset])
            & (
                pivot_distances[0, active + offset] - pivot_distances[0, active]
                <= max_distance
            )
        ]
        candidates = active[roots[order[active]] != roots[order[active + offset]]]
        for distances in pivot_distances[1:]:
            if not len(candidates):
                break
            candidates = candidates[
                np.abs(distances[candidates] - distances[candidates + offset])
                <= max_distance
            ]
        candidates = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= max_distance
        ]
        roots = _union_pairs(roots, order[candidates], order[candidates + offset])
    return roots


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge pairs with vectorized union-find: attach the larger root to the smaller, then compress paths."""
    while (roots[left] != roots[right]).any():
        pair_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
