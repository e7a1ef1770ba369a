"""Primary-key tables designed for frequent small upserts and deletes.

A table is range-partitioned by key, and each range is a layered dataset. A batch reads only the
ranges that contain its keys and writes only its changed rows. Each range is compacted
independently once it has too many layers, and is split when it grows too large.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, expr, lit, percentile_approx

from beatledger.sources.commits import Snapshot
from beatledger.sources.layers import (
    add_layer,
    read_latest_rows,
    get_layer_sizes,
    get_range_bytes,
)

_MIN_POSITION = -(1 << 63)
_RANGE_PREFIX = "keys_from"


@dataclass(frozen=True)
class KeyedTable:
    """The definition of a keyed Parquet table within a `Snapshot`.

    `position` is a bigint SQL expression over the keys, used to range-partition the table. Keys
    that tend to change together should have nearby positions.
    """

    name: str
    schema: str
    keys: tuple[str, ...]
    position: str
    max_folders: int = 16

    def read(self, snapshot: Snapshot, only: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to those that match `only`.

        `only` must contain the key columns that `position` references.
        """
        lower_bounds = self._starts(snapshot)
        if only is not None and len(lower_bounds) > 1:
            lower_bounds = only.agg(collect_set(self._range_of(lower_bounds))).first()[
                0
            ]
        datasets = [f"{self._prefix}{bound}" for bound in lower_bounds]
        return read_latest_rows(snapshot, datasets, self.schema, self.keys, only)

    def merge(self, snapshot: Snapshot, changes: DataFrame) -> None:
        """Stage upserts and deletes with `add_layer`, then compact and split ranges as needed.

        `changes` must have at most one row per key in each commit.
        """
        target_bytes = get_range_bytes(snapshot.spark)
        to_compact = []
        split_counts = {}
        for dataset in self._write(snapshot, changes, self._starts(snapshot)):
            layer_sizes = get_layer_sizes(snapshot, dataset)
            # A range with a single position cannot be split, so retry only once its size doubles.
            base_bytes = layer_sizes[0] if len(layer_sizes) > 1 else 0
            is_oversized = sum(layer_sizes) > 2 * max(target_bytes, base_bytes)
            if is_oversized:
                split_counts[dataset] = sum(layer_sizes) // target_bytes
            if is_oversized or len(layer_sizes) > self.max_folders:
                to_compact.append(dataset)
        if to_compact:
            lower_bounds = {
                *map(self._start_of, to_compact),
                *self._cuts(snapshot, split_counts),
            }
            current_df = read_latest_rows(snapshot, to_compact, self.schema, self.keys)
            for dataset in to_compact:
                snapshot.assign(dataset, [])
            self._write(snapshot, current_df, sorted(lower_bounds))

    @property
    def _prefix(self) -> str:
        return f"{self.name}."

    @property
    def _rounded_position(self) -> str:
        """The `position` expression, rounded to double precision.

        Percentiles are computed as doubles, and a split point must match an actual position.
        """
        return f"bigint(double({self.position}))"

    def _start_of(self, dataset: str) -> int:
        return int(dataset.removeprefix(self._prefix))

    def _starts(self, snapshot: Snapshot) -> list[int]:
        table_datasets = (
            name for name in snapshot.datasets if name.startswith(self._prefix)
        )
        return sorted({_MIN_POSITION, *map(self._start_of, table_datasets)})

    def _range_of(self, lower_bounds: list[int]) -> Column:
        """Find the greatest lower bound at or below each row's position, using binary search."""
        bounds_sql = (
            f"CAST(split('{','.join(map(str, lower_bounds))}', ',') AS ARRAY<BIGINT>)"
        )
        steps = ", ".join(
            str(1 << bit) for bit in reversed(range(len(lower_bounds).bit_length()))
        )
        can_advance = f"get({bounds_sql}, at + step) <= {self._rounded_position}"
        advance_sql = f"(at, step) -> if({can_advance}, at + step, at)"
        return expr(f"get({bounds_sql}, aggregate(array({steps}), 0, {advance_sql}))")

    def _cuts(self, snapshot: Snapshot, split_counts: dict[str, int]) -> list[int]:
        """Compute split points that divide oversized datasets into ranges of similar row count."""
        if not split_counts:
            return []
        df = read_latest_rows(snapshot, list(split_counts), self.schema, self.keys)
        num_ranges = sum(split_counts.values()) + 1
        quantiles = expr(
            f"array({', '.join(f'{n / num_ranges:.9f}D' for n in range(1, num_ranges))})"
        )
        split_points = percentile_approx(
            expr(self._rounded_position), quantiles, 100 * num_ranges
        )
        return df.agg(split_points).first()[0] or []

    def _write(
        self, snapshot: Snapshot, df: DataFrame, lower_bounds: list[int]
    ) -> list[str]:
        if len(lower_bounds) == 1:
            df = df.withColumn(_RANGE_PREFIX, lit(lower_bounds[0]))
        else:
            df = df.withColumn(_RANGE_PREFIX, self._range_of(lower_bounds)).hint(
                "rebalance", _RANGE_PREFIX
            )
        return add_layer(snapshot, df, _RANGE_PREFIX, self._prefix)
