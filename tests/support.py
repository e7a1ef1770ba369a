"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from beatledger.catalog import load_equivalent_sql
from beatledger.schemas import TABLE_SCHEMAS
from beatledger.sources.commits import Snapshot

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of table `name`; omitted columns are null."""
    columns = (column.split() for column in TABLE_SCHEMAS[name].split(", "))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    return pa.Table.from_pylist(list(rows), schema)


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def make_incidents_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build a typed incidents DataFrame; `incident_id` defaults to the 1-based row number."""
    rows_with_ids = (
        {"incident_id": incident_id, **row}
        for incident_id, row in enumerate(rows, start=1)
    )
    return table(spark, "incident_records", rows_with_ids)


def make_raw_lines_df(
    spark: SparkSession, texts: Iterable[str] = (), **files: Iterable[str]
) -> DataFrame:
    """Build a DataFrame of raw lines with `line_id` starting at 1.

    `texts` comes first, as one source file. Each keyword argument adds a source file of that name.
    """
    pairs = [
        (file, text)
        for file, lines in {"export": texts, **files}.items()
        for text in lines
    ]
    rows = (
        {"line_id": line_id, "source_file": file, "line": text}
        for line_id, (file, text) in enumerate(pairs, start=1)
    )
    return table(spark, "incident_lines", rows)


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every table to `folder` as Parquet; tables that are not passed in are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_text(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def read_part_files(folder: Path | str) -> list[str]:
    """Return the contents of each part file in `folder`, sorted by file name."""
    return [part.read_bytes().decode() for part in sorted(Path(folder).glob("part-*"))]


def snapshot_folder(folder: Path) -> dict[Path, bytes]:
    """Map the path of every file under `folder` to its contents."""
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return _sort_rows(map(tuple, df.collect()))


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return _arrow_to_tuples(run_sql(sql, data_dir))


def get_sql_columns(name: str, data_dir: str) -> list[str]:
    return run_sql(load_equivalent_sql(name), data_dir).column_names


def assert_matches_sql(result_df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the equivalent SQL for query `name`."""
    expected = run_sql(load_equivalent_sql(name), data_dir)
    arrow_types = _ARROW_TYPES | {"double": pa.float64()}
    assert [(column, arrow_types[dtype]) for column, dtype in result_df.dtypes] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_same_rows(_arrow_to_tuples(result_df.toArrow()), _arrow_to_tuples(expected))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order and allowing for floating-point error."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


@contextmanager
def failing_commit(version: int, after_commit: bool = False) -> Iterator[None]:
    """Inject a failure just before, or just after, snapshot `version` is committed."""
    original_commit = Snapshot.commit

    def commit_or_fail(snapshot: Snapshot, batch_id: int | None = None) -> None:
        should_fail = snapshot.version + 1 == version
        if after_commit or not should_fail:
            original_commit(snapshot, batch_id)
        if should_fail:
            raise RuntimeError("stopped on purpose")

    with mock.patch.object(Snapshot, "commit", commit_or_fail):
        yield


def _arrow_to_tuples(arrow_table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
