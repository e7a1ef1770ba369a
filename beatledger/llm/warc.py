"""Read and write web pages as WARC archives on any file system Spark supports.

Pages are rows of `page_id`, `url` and `html`. Null HTML is treated as empty, a null or empty URL
becomes `about:blank`, and spaces and control characters in a URL are percent-encoded. Every row
becomes a record, even if its id is null or duplicated. Other columns are ignored.
"""

from datetime import UTC, datetime
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    sha2,
    substring_index,
    unhex,
    unix_seconds,
    when,
)

from beatledger.llm.steps import materialize, text_or_empty
from beatledger.llm.tasks import (
    Batches,
    rows_to_batch,
    split_batches_by_size,
    map_batches,
)
from beatledger.llm.warc_records import decode_archive, encode_record
from beatledger.plans.hints import broadcast_if_small
from beatledger.plans.skew import lookup_join
from beatledger.sources.files import (
    list_names,
    get_fs_and_path,
    require_complete,
    require_not_exists,
)

CAPTURE_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("captured_at", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_digest", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        ("payload", pa.binary()),
    ]
)

_MEMBER_SCHEMA = pa.schema([("member", pa.binary())])
_SUFFIX = ".warc.gz"
_RECORDS_PER_BATCH = 256


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: str | None = None,
    min_revisit_bytes: int = 1000,
    records_per_archive: int = 10_000,
    level: int = 1,
) -> None:
    """Write `pages` to the new directory `output_dir`, compressed at gzip `level`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is
    stored as a response and the others as revisit records. `captured_at` names a timestamp column;
    missing timestamps default to the Unix epoch. Each archive is read in full by a single task, so
    tune `records_per_archive` to the page size.
    """
    spark = pages.sparkSession
    require_not_exists(spark, output_dir)
    seconds = (
        unix_seconds(col(captured_at).cast("timestamp")) if captured_at else lit(0)
    )
    hashed_pages = pages.select(
        col("page_id").cast("bigint"),
        "url",
        coalesce(seconds, lit(0)).alias("seconds"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    responses = materialize(
        hashed_pages.filter(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("response"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    refers_to = when(~col("response").eqNullSafe(col("page_id")), col("response"))
    records = lookup_join(hashed_pages, responses, ["content"], "left").select(
        "page_id", "url", "seconds", "payload", refers_to.alias("refers_to")
    )

    # Use Spark's text writer because its commit protocol makes task retries safe. It writes bytes
    # unchanged, and its line separator restores the trailing zero byte stripped from each record.
    def encode(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "payload"):
            members = [
                encode_record(
                    page_id, url, _format_iso_time(seconds), payload, response_id, level
                )[:-1]
                for page_id, url, seconds, payload, response_id in zip(
                    *batch.to_pydict().values()
                )
            ]
            yield pa.record_batch([members], _MEMBER_SCHEMA)

    lines = map_batches(records, encode, _MEMBER_SCHEMA).select(
        col("member").cast("string")
    )
    lines.write.option("maxRecordsPerFile", records_per_archive).text(
        output_dir, "none", lineSep="\0"
    )
    for name in list_names(spark, output_dir):
        file_system, part_path = get_fs_and_path(spark, f"{output_dir}/{name}")
        _, archive_path = get_fs_and_path(
            spark, f"{output_dir}/{name.removesuffix('.txt')}{_SUFFIX}"
        )
        if not file_system.rename(part_path, archive_path):
            raise OSError(f"{output_dir}/{name} could not be given its archive name")


def read_archive_files(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the name (`archive`) and `content` of each file in a fully written `archive_dir`."""
    require_complete(spark, archive_dir)
    files = spark.read.format("binaryFile").load(archive_dir)
    return files.select(substring_index("path", "/", -1).alias("archive"), "content")


def read_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return one row per record, with its `archive` name and the columns of `CAPTURE_SCHEMA`.

    A corrupt archive fails the job.
    """
    schema = CAPTURE_SCHEMA.insert(0, pa.field("archive", pa.string()))

    def decode(batches: Batches) -> Batches:
        for batch in batches:
            for name, content in zip(batch["archive"].to_pylist(), batch["content"]):
                rows = (
                    (name, *capture) for capture in decode_archive(content.as_buffer())
                )
                while chunk := list(islice(rows, _RECORDS_PER_BATCH)):
                    yield rows_to_batch(chunk, schema)

    return map_batches(read_archive_files(spark, archive_dir), decode, schema)


def restore_pages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the rows of `read_archives`, filling in each revisit's `payload` from its response.

    The payload stays null if that response is missing. Only revisited payloads are joined, and
    skewed join keys are spread across tasks.
    """
    records = materialize(read_archives(spark, archive_dir))
    join_keys = ["refers_to", "payload_digest"]
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'").drop("payload")
    referenced_keys = broadcast_if_small(
        materialize(revisits.select(*join_keys).distinct())
    )
    payloads = materialize(
        responses.selectExpr("page_id AS refers_to", "payload_digest", "payload")
        .join(referenced_keys, join_keys, "left_semi")
        .dropDuplicates(join_keys)
    )
    return responses.unionByName(lookup_join(revisits, payloads, join_keys, "left"))


def _format_iso_time(seconds: int) -> str:
    return datetime.fromtimestamp(seconds, UTC).isoformat().replace("+00:00", "Z")
