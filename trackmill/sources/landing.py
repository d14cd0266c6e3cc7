"""The landing zone, which holds the raw tracker responses written by the poller and the team configuration."""

from copy import copy
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trackmill.sources.pages import split_search_pages
from trackmill.storage.files import Location

SCHEMAS = {
    "issue_docs": "fetch_id bigint, poll_no int, team_key string, fetched_at timestamp, doc string",
    "detail_pages": "page_id bigint, poll_no int, resource string, issue_id string, page_no int, body string",
    "worklog_feed": "page_id bigint, feed string, body string",
    "sprint_listings": """sprint_id string, fetched_at timestamp,
        issue struct<id: string, key: string, updated: string>""",
    "board_listings": """fetch_id bigint, poll_no int, project_key string, board_id bigint,
        board_name string, board_type string""",
    "sprint_pages": "page_id bigint, poll_no int, board_id bigint, page_no int, body string",
    "site_pages": "page_id bigint, poll_no int, resource string, page_no int, body string",
    "teams": """team_id bigint, team_key string, team_name string, board_id bigint, is_active boolean,
        tracking_start_date date, description string""",
    "stored_issues": """issue_id string, row_id bigint, issue_key string, team_id bigint, type_id string,
        status_id string, priority_id string, summary string, story_points double, assignee_id string,
        reporter_id string, creator_id string, resolution_name string, resolved_at timestamp, due_date date,
        created_at timestamp, updated_at timestamp, parent_id string, epic_id string, description string,
        is_deleted boolean""",
    "sync_state": """state_id bigint, team_id bigint, entity_type string, last_synced_at timestamp,
        last_entity_updated_at timestamp, last_cursor string, last_run_status string, last_run_id bigint,
        error_message string""",
    "sync_runs": """run_id bigint, launch_id bigint, team_id bigint, entity_type string, status string,
        triggered_by string, started_at timestamp, finished_at timestamp, records_fetched bigint,
        records_created bigint, records_updated bigint, records_deleted bigint, records_failed bigint,
        error_message string""",
}

# A poller may write full search responses instead of individual issue documents.
_SEARCH_PAGES = "search_pages"
_SEARCH_PAGES_SCHEMA = (
    "page_id bigint, poll_no int, team_key string, fetched_at timestamp, body string"
)

# Spark's default JSON timestamp format has only millisecond precision.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"}

# Repartition key for each table that is expensive to parse, used to distribute its rows across cores.
_REPARTITION_KEYS = {"issue_docs": "fetch_id", "detail_pages": "page_id"}

# Config key and default for the small-table threshold, in bytes per core. Spark does not split a scan into
# partitions smaller than this default.
SMALL_BYTES_PER_CORE = "spark.trackmill.smallBytesPerCore"
_DEFAULT_SMALL_BYTES_PER_CORE = 4 * 2**20
# Cap on the core count in the threshold: idle cores on a large cluster do not justify shuffling more raw JSON.
_REPARTITION_CORES = 16


@dataclass(frozen=True)
class CustomFields:
    """Site-specific names of the story point, sprint and epic fields. If ``epic`` is None, no epic is set."""

    story_points: str = "customfield_10038"
    sprints: str = "customfield_10020"
    epic: str | None = "epic_link"


DEFAULT_FIELDS = CustomFields()


class Landing:
    """Reader for one site's landing tables: ``<name>.parquet``, falling back to JSON Lines files in ``<name>``.

    Tables may contain duplicate rows. Deduplicating here would shuffle every raw document, so jobs that count
    rows deduplicate after projection. Jobs that select one row per key need no extra deduplication.
    """

    def __init__(
        self, spark: SparkSession, folder: str, fields: CustomFields = DEFAULT_FIELDS
    ):
        self.spark = spark
        self.folder = Location(spark, folder)
        self.fields = fields
        self._replaced: dict[str, DataFrame] = {}

    def replacing(self, table_name: str, df: DataFrame) -> "Landing":
        """Return a copy of this reader with one table overridden by ``df``, such as a streaming micro-batch."""
        landing = copy(self)
        landing._replaced = {**self._replaced, table_name: df}
        return landing

    def _location(self, table_name: str) -> Location:
        base_names = (
            [table_name, _SEARCH_PAGES] if table_name == "issue_docs" else [table_name]
        )
        candidates = [
            self.folder / f"{base_name}{suffix}"
            for base_name in base_names
            for suffix in (".parquet", "")
        ]
        return next(
            (location for location in candidates if location.exists()), candidates[0]
        )

    def has(self, table_name: str) -> bool:
        """Return whether the table exists in the landing zone."""
        return self._location(table_name).exists()

    def _is_small(self, table_name: str) -> bool:
        """Return whether the table is small enough that scanning it would leave cores idle."""
        location = self._location(table_name)
        cores = self.spark.sparkContext.defaultParallelism
        bytes_per_core = int(
            self.spark.conf.get(
                SMALL_BYTES_PER_CORE, str(_DEFAULT_SMALL_BYTES_PER_CORE)
            )
        )
        return location.exists() and location.size() < bytes_per_core * min(
            cores, _REPARTITION_CORES
        )

    def _scan(self, table_name: str) -> DataFrame:
        if table_name in self._replaced:
            return self._replaced[table_name]
        path = self._location(table_name).path
        is_paged = path.removesuffix(".parquet").endswith(_SEARCH_PAGES)
        reader = self.spark.read.schema(
            _SEARCH_PAGES_SCHEMA if is_paged else SCHEMAS[table_name]
        )
        df = (
            reader.parquet(path)
            if path.endswith(".parquet")
            else reader.options(**JSON_OPTIONS).json(path)
        )
        return split_search_pages(df) if is_paged else df

    def table(self, table_name: str) -> DataFrame:
        """Read a landing table, repartitioning it if it is small and expensive to parse."""
        df = self._scan(table_name)
        if table_name in _REPARTITION_KEYS and self._is_small(table_name):
            return df.repartition(
                self.spark.sparkContext.defaultParallelism,
                _REPARTITION_KEYS[table_name],
            )
        return df

    def polls(self, table_name: str) -> list[int]:
        """Return the poll numbers present in a table, in ascending order."""
        return poll_numbers(self._scan(table_name))


def poll_numbers(df: DataFrame) -> list[int]:
    """Collect the sorted distinct ``poll_no`` values. There are only a few per day, regardless of data volume."""
    return sorted(poll_no for (poll_no,) in df.select("poll_no").distinct().collect())


def write_landing_json(df: DataFrame, folder: str, table_name: str) -> None:
    """Write a landing table as JSON Lines files, partitioned by ``poll_no``."""
    df.write.partitionBy("poll_no").options(**JSON_OPTIONS).json(
        f"{folder}/{table_name}"
    )
