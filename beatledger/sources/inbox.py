"""Structured Streaming file sources for landing directories."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from beatledger.schemas import TABLE_SCHEMAS

# By default Spark ignores files more than a week older than the newest one. Raise the limit so
# that late-arriving files are still processed.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Inbox:
    """A landing directory with its streaming rate limit and trigger settings.

    Files must be moved in atomically and must not be modified afterwards. `files_per_batch`
    limits the micro-batch size. With a `poll_interval`, such as `"1 minute"`, the stream keeps
    running; without one it stops after processing all available files.
    """

    path: str
    files_per_batch: int | None = None
    poll_interval: str | None = None

    def lines(self, spark: SparkSession) -> DataFrame:
        """Read incoming text files as a streaming DataFrame with a `line` column."""
        return self._reader(spark).schema("line string").text(self.path)

    def updates(self, spark: SparkSession) -> DataFrame:
        """Read incoming Parquet files as a streaming DataFrame of change events."""
        return (
            self._reader(spark)
            .schema(TABLE_SCHEMAS["incident_updates"])
            .parquet(self.path)
        )

    @property
    def trigger(self) -> dict[str, str | bool]:
        """The keyword arguments for `DataStreamWriter.trigger`."""
        if self.poll_interval:
            return {"processingTime": self.poll_interval}
        return {"availableNow": True}

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        reader = spark.readStream.options(
            maxFileAge=_MAX_FILE_AGE, recursiveFileLookup=True
        )
        if self.files_per_batch:
            return reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader
