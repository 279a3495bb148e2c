"""File discovery using path patterns, date directories and modification-time watermarks."""

import re
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.functions.dates import date_range
from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.cleaning import create_empty_df
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.schemas import TABLES
from tallyhouse.storage import Location

DEFAULT_SEARCH_DAYS = 7
# Spark loads a file's content as a single value, so tasks stream files larger than this instead.
MAX_CONTENT_BYTES = 2**28
WILDCARDS = {"**": ".*", "*": "[^/]*", "#": "[0-9]"}
_WILDCARD = re.compile(r"(\*\*|\*|#)")


def get_search_days(today: date, start: date | None = None) -> list[date]:
    """Return the dates whose directories a load scans. A missing or future ``start`` defaults to a week ago."""
    if start is None or start > today:
        start = today - timedelta(days=DEFAULT_SEARCH_DAYS)
    return date_range(start, today)


def path_matches(pattern: str) -> Column:
    """Build a ``file_path`` predicate: ``*`` matches within a path segment, ``**`` any text and ``#`` a digit."""
    tokens = _WILDCARD.split(pattern)
    regex = "".join(WILDCARDS.get(token) or re.escape(token) for token in tokens)
    return col("file_path").startswith(tokens[0]) & col("file_path").rlike(f"^{regex}$")


def get_base_dir(pattern: str) -> str:
    """Return the deepest directory that contains every match of ``pattern``."""
    return _WILDCARD.split(pattern)[0].rpartition("/")[0]


def extract_folder_date() -> Column:
    """Extract the date from a ``year/month/day/`` path prefix, zero-padded or not. Null if there is none."""
    return _extract_path_date(r"^(\d{4}/\d\d?/\d\d?)/")


def extract_file_name_date() -> Column:
    """Extract the ``YYYY-MM-DD`` date that follows the first ``_`` in a path. Null if there is none."""
    return _extract_path_date(r"^[^_]*_(\d{4}-\d\d-\d\d)")


def filter_new_files(
    files_df: DataFrame, days: Sequence[date], mark: datetime
) -> DataFrame:
    """Return the files for ``days`` modified after the watermark ``mark``, with each load's next watermark."""
    new_files_df = files_df.where(
        col("folder_date").isin(list(days)) & (col("modified_at") > mark)
    )
    new_files_df = new_files_df.select(
        "load_name", "file_path", "folder_date", "modified_at"
    )
    return lookup(
        new_files_df,
        aggregate(new_files_df, ["load_name"], new_mark="max(modified_at)"),
        ["load_name"],
    )


def read_folders(
    spark: SparkSession, root: str, folders: Iterable[str], any_size: bool = False
) -> DataFrame:
    """Recursively read the files in ``folders``, with paths relative to ``root``. Missing directories are skipped.

    Path and modification-time filters are pushed down to the file listing, and a file is opened only if
    ``content`` is used. With ``any_size``, files larger than ``MAX_CONTENT_BYTES`` have null content and a
    ``location`` to stream from.
    """
    requested_paths = {
        f"{str(root).rstrip('/')}/{folder}".rstrip("/") for folder in folders
    }
    top_level_paths = (
        path
        for path in sorted(requested_paths)
        if not any(path.startswith(f"{other}/") for other in requested_paths)
    )
    paths = [path for path in top_level_paths if Location(spark, path).exists()]
    if not paths:
        return create_empty_df(spark, TABLES["landing_files"])
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    if not any_size:
        return _select_relative_paths(root, files_df, "content")
    is_small = col("length") <= MAX_CONTENT_BYTES
    small_files_df = _select_relative_paths(
        root, files_df.where(is_small), "content", "string(NULL) AS location"
    )
    return small_files_df.union(
        _select_relative_paths(
            root, files_df.where(~is_small), "binary(NULL)", "_metadata.file_path"
        )
    )


def read_message_folders(
    spark: SparkSession, root: str, days: Sequence[date] | None
) -> DataFrame:
    """Read order messages from files laid out as ``year/month/day/feed/tenant/name``."""
    if days is None:
        folders = {""}
    else:
        folders = {
            name
            for d in days
            for name in (f"{d:%Y/%m/%d}", f"{d.year}/{d.month}/{d.day}")
        }
    return _to_messages(read_folders(spark, root, folders))


def stream_message_folders(reader: DataStreamReader, root: str) -> DataFrame:
    """Like :func:`read_message_folders`, but return a streaming DataFrame."""
    reader = reader.format("binaryFile").schema(
        "path string, modificationTime timestamp, length long, content binary"
    )
    return _to_messages(
        _select_relative_paths(
            root, reader.option("recursiveFileLookup", True).load(root), "content"
        )
    )


def _select_relative_paths(root: str, files_df: DataFrame, *columns: str) -> DataFrame:
    prefix_length = (
        len(Location(files_df.sparkSession, root).absolute_path().rstrip("/")) + 1
    )
    absolute_path_sql = "url_decode(replace(regexp_replace(_metadata.file_path, '^[^/]*(//[^/]*)?', ''), '+', '%2B'))"
    return files_df.selectExpr(
        f"substring({absolute_path_sql}, {prefix_length + 1}) AS file_path",
        "_metadata.file_modification_time AS modified_at",
        *columns,
    )


def _to_messages(files_df: DataFrame) -> DataFrame:
    return files_df.selectExpr(
        "file_path",
        "modified_at",
        "split_part(file_path, '/', 4) AS feed",
        "split_part(file_path, '/', 5) AS business_type",
        "string(content) AS body",
    )


def _extract_path_date(pattern: str) -> Column:
    return expr(
        f"try_cast(nullif(replace(regexp_extract(file_path, r'{pattern}'), '/', '-'), '') AS date)"
    )
