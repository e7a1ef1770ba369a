"""Count the sources near each probe in a dense cell, at a per-probe cost independent of density.

Sources are processed in time order, one block at a time, and accumulated in a one-metre raster of
the cell. Sources from earlier blocks that lie within a circle are counted using row-wise prefix
sums, so only those in the current block are compared pairwise with the probe. A probe's result is
its cumulative count at the end of its time window minus that at the start.
"""

from math import isqrt
from typing import NamedTuple

import numpy as np

_BLOCK = 512


class Points(NamedTuple):
    """Integer coordinates in metres."""

    x: np.ndarray
    y: np.ndarray

    def at(self, index: np.ndarray | slice) -> "Points":
        """Return the points selected by `index`."""
        return Points(self.x[index], self.y[index])


def sweep(
    sources: Points,
    weights: np.ndarray,
    probes: Points,
    index_ranges: np.ndarray,
    reach_m: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total weight and last index of the sources within `reach_m` of each probe.

    Each probe considers the sources from `index_ranges[0]` (inclusive) to `index_ranges[1]`
    (exclusive). The returned index is undefined where the weight is 0.
    """
    raster = _Raster(sources, reach_m)
    counts = np.zeros(index_ranges.shape, np.int64)
    latest_indexes = np.full(len(probes.x), -1)
    block_starts = np.arange(0, len(weights) + 1, _BLOCK)
    queues = [
        np.split(order, np.searchsorted(endpoints[order], block_starts[1:]))
        for endpoints, order in zip(index_ranges, np.argsort(index_ranges))
    ]
    for block_start, *block_queues in zip(block_starts, *queues):
        block = np.arange(block_start, min(block_start + _BLOCK, len(weights)))
        for bound, queue in enumerate(block_queues):
            for batch in np.split(queue, range(_BLOCK, len(queue), _BLOCK)):
                mask = within_reach(probes.at(batch), sources.at(block), reach_m)
                mask &= block < index_ranges[bound, batch, None]
                counts[bound, batch] = (
                    raster.weight_near(probes.at(batch)) + mask @ weights[block]
                )
                if bound:
                    latest_indexes[batch] = np.where(mask, block, -1).max(
                        axis=1, initial=-1
                    )
        end_queue = block_queues[1]
        for probe in end_queue[
            (latest_indexes[end_queue] < 0)
            & (counts[1, end_queue] > counts[0, end_queue])
        ]:
            latest_indexes[probe] = raster.latest_near(*probes.at(probe))
        raster.draw(sources.at(block), weights[block], block)
    return counts[1] - counts[0], latest_indexes


def within_reach(probes: Points, sources: Points, reach_m: int) -> np.ndarray:
    """Return a probe-by-source boolean mask of the pairs at most `reach_m` apart."""
    return (probes.x[:, None] - sources.x) ** 2 + (
        probes.y[:, None] - sources.y
    ) ** 2 <= reach_m**2


class _Raster:
    """Raster of processed sources: row-wise prefix sums of weights and the last index per pixel."""

    def __init__(self, sources: Points, reach_m: int):
        self.west = sources.x.min()
        self.south = sources.y.min()
        self.reach_m = reach_m
        self.width = np.ptp(sources.x) + 1
        self.height = np.ptp(sources.y) + 1
        self.running = np.zeros((self.height, self.width + 1), np.int64)
        self.latest = np.full((self.height, self.width), -1, np.int32)
        self.steps = np.arange(-reach_m, reach_m + 1)
        self.half_widths = np.array(
            [isqrt(reach_m**2 - offset**2) for offset in self.steps.tolist()]
        )
        self.disc = np.abs(self.steps) <= self.half_widths[:, None]
        self.is_blank = True

    def draw(self, points: Points, weights: np.ndarray, indexes: np.ndarray) -> None:
        rows = points.y - self.south
        columns = points.x - self.west
        np.maximum.at(self.latest, (rows, columns), indexes)
        for row, column, weight in zip(
            rows.tolist(), columns.tolist(), weights.tolist()
        ):
            self.running[row, column + 1 :] += weight
        self.is_blank = False

    def weight_near(self, probes: Points) -> np.ndarray | int:
        if self.is_blank:
            return 0
        rows = probes.y[:, None] - self.south + self.steps
        columns = probes.x[:, None] - self.west
        clipped_rows = rows.clip(0, self.height - 1)
        row_starts = clipped_rows * (self.width + 1)
        prefix_sums = self.running.ravel()
        right_sums = prefix_sums[
            row_starts + (columns + self.half_widths + 1).clip(0, self.width)
        ]
        left_sums = prefix_sums[
            row_starts + (columns - self.half_widths).clip(0, self.width)
        ]
        return (right_sums - left_sums).sum(axis=1, where=rows == clipped_rows)

    def latest_near(self, x: int, y: int) -> int:
        top = y - self.south - self.reach_m
        left = x - self.west - self.reach_m
        diameter = len(self.steps)
        patch = self.latest[
            max(top, 0) : top + diameter, max(left, 0) : left + diameter
        ]
        disc_mask = self.disc[max(-top, 0) :, max(-left, 0) :][
            : patch.shape[0], : patch.shape[1]
        ]
        return patch.max(where=disc_mask, initial=-1)
