"""The landing zone: a folder of Parquet tables holding raw data from the source systems."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode
from pyspark.sql.types import StructType

from carelake.session import apply_defaults
from carelake.sources.csv_files import parse_line
from carelake.sources.extracts import EXTRACTS, MODEL_EXTRACTS

LINES_SCHEMA = "file_name string, line_no bigint, dataset string, line_text string"
ACTIVITY_SCHEMA = "event_id bigint, event_time timestamp_ntz, kind string, patient string, organization string"
ACTIVITY_KINDS = ("registration", "encounter")
REQUESTS_SCHEMA = (
    "request_id bigint, requested_at timestamp_ntz, request_kind string, entity string, "
    "source_id string, new_source_id string"
)


class LandingZone:
    """Reader for the landing tables, each stored at ``<folder>/<table>.parquet``.

    Model extracts land as ``raw_<name>``, with one string column per field. Supplementary
    extracts land unparsed in ``extract_lines``, with one row per line of each file.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        apply_defaults(spark)
        self.spark = spark
        self.folder = folder
        self.staged: Mapping[str, DataFrame] = _StagingViews(self)

    def path(self, table_name: str) -> str:
        """Return the path of a landing table."""
        return f"{self.folder}/{table_name}.parquet"

    def raw(self, name: str) -> DataFrame:
        """Read any of the fifteen extracts with all columns as strings."""
        extract = EXTRACTS[name]
        if name in MODEL_EXTRACTS:
            return self._read(f"raw_{name}", extract.raw_schema)
        fields = parse_line(col("line_text"), extract.fields).alias("fields")
        return self.data_lines(name).select(fields).select("fields.*")

    def timed_encounters(self) -> DataFrame:
        """Return the staged encounters with filter pushdown blocked on ``start_time``."""
        return prevent_filter_pushdown(self.staged["encounters"], "start_time")

    def data_lines(self, *datasets: str) -> DataFrame:
        """Read the lines of the given supplementary extracts, skipping headers and empty lines."""
        return self._read("extract_lines", LINES_SCHEMA).filter(
            col("dataset").isin(*datasets)
            & (col("line_no") != 1)
            & (col("line_text") != "")
        )

    def activity(self) -> DataFrame:
        """Read the registration and encounter events received since the extracts were taken."""
        return self._read("activity_feed", ACTIVITY_SCHEMA)

    def requests(self) -> DataFrame:
        """Read the records office's requests to fetch, delete or rename records."""
        return self._read("record_requests", REQUESTS_SCHEMA)

    def _read(self, table_name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table_name))


class _StagingViews(Mapping[str, DataFrame]):
    """Lazy staging views over the landing zone, for jobs that do not materialize staging tables."""

    def __init__(self, landing: LandingZone) -> None:
        self._landing = landing
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = EXTRACTS[name].stage(self._landing.raw(name))
        return self._tables[name]

    def __iter__(self) -> Iterator[str]:
        return iter(EXTRACTS)

    def __len__(self) -> int:
        return len(EXTRACTS)


def prevent_filter_pushdown(staged_df: DataFrame, column: str) -> DataFrame:
    """Block filter pushdown on ``column`` so Spark does not re-parse it in every predicate.

    Spark pushes a filter through a projection by inlining the column's full expression into each
    comparison. The filter cannot be pushed through a generator, and exploding a one-element array
    leaves the rows unchanged.
    """
    return staged_df.withColumn(column, explode(array(column)))
