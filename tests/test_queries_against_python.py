"""Test built-in queries that have no SQL equivalent against brute-force implementations or accuracy thresholds."""

import csv
import gzip
import io
import re
import statistics
import zipfile
from collections import Counter
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from tallyhouse.backoffice import queries as backoffice
from tallyhouse.crm import queries as crm
from tallyhouse.functions.naming import plain_name, snake_name
from tallyhouse.marketing import queries as marketing
from tallyhouse.marketing.attribution import KNOWN_COLUMNS
from tallyhouse.realestate import queries as realestate
from tallyhouse.web import queries as web
from tallyhouse.web.sql import EXACT_ROLLING_REACH
from tests.support import connect_duckdb, group_rows, sort_rows, collect_rows


@pytest.fixture
def folder(sample_lakes):
    return str(sample_lakes / "sf0.01")


def find_matching_files(folder: str, pattern: str) -> list[dict]:
    landing_files = pq.read_table(f"{folder}/landing_files.parquet").to_pylist()
    return [file for file in landing_files if re.fullmatch(pattern, file["file_path"])]


def open_csv_readers(file: dict, separator: str = ",") -> dict[str, csv.DictReader]:
    """Return CSV readers keyed by file or archive member name, or an empty dict if the file is corrupt."""
    path, content = file["file_path"], file["content"]
    try:
        if path.endswith(".zip"):
            archive = zipfile.ZipFile(io.BytesIO(content))
            members = {name: archive.read(name) for name in archive.namelist()}
        else:
            members = {
                path.rpartition("/")[2]: (
                    gzip.decompress(content) if path.endswith(".gz") else content
                )
            }
    except (EOFError, OSError, zipfile.BadZipFile):
        return {}
    return {
        name: csv.DictReader(io.StringIO(raw.decode(), ""), delimiter=separator)
        for name, raw in members.items()
    }


def read_csv_records(
    file: dict, separator: str = ",", rename=str
) -> list[tuple[str, dict]]:
    return [
        (member, {rename(name): value or None for name, value in record.items()})
        for member, reader in open_csv_readers(file, separator).items()
        for record in reader
    ]


def parse_or_none(parser, text: str | None):
    try:
        return text and parser(text)
    except ValueError:
        return None


def instant(text: str) -> datetime:
    timestamp = (
        datetime.fromtimestamp(int(text), UTC)
        if text.isdigit()
        else datetime.fromisoformat(text)
    )
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def test_ingest_attribution_files(spark, folder):
    files = find_matching_files(folder, r"attribution/.*csv\.gz")
    parsers = dict.fromkeys(KNOWN_COLUMNS, str) | {
        "_created_at_": instant,
        "_revenue_usd_": float,
    }
    max_modified_at = max(file["modified_at"] for file in files)
    expected = [
        (
            file["file_path"],
            *(
                parse_or_none(parser, record.get(name))
                for name, parser in parsers.items()
            ),
            max_modified_at,
        )
        for file in files
        for _, record in read_csv_records(file, rename=plain_name)
    ]
    assert collect_rows(marketing.ingest_attribution_files(spark, folder)) == sort_rows(
        expected
    )


def test_ingest_marketing_archives(spark, folder):
    parsers = dict(SendID=int, SubscriberKey=str, EmailAddress=str, createdAt=instant)
    parsers |= dict(BounceReason=str, DeviceAttribute=str)
    expected = [
        (
            file["file_path"],
            datetime.strptime(file["file_path"][-12:], "%d%m%Y.zip").date(),
            "sftp_" + member.partition(".")[0],
            *(
                parse_or_none(parser, record.get(name))
                for name, parser in parsers.items()
            ),
        )
        for file in find_matching_files(folder, r"marketing/[^/]*/mail_\d{8}\.zip")
        for member, record in read_csv_records(file, "|")
    ]
    assert collect_rows(
        marketing.ingest_marketing_archives(spark, folder)
    ) == sort_rows(expected)


def test_ingest_latest_extract(spark, folder):
    extracts = find_matching_files(folder, r"erp/[^/]*/[^/]*invoices[^/]*\.zip[^/]*")
    expected = []
    for files in group_rows(
        extracts, lambda file: file["file_path"].split("/")[1]
    ).values():
        latest_file = max(files, key=lambda file: file["file_path"])
        rows = [record for _, record in read_csv_records(latest_file)]
        non_empty_columns = {
            name for row in rows for name, value in row.items() if value
        }
        expected += [
            (latest_file["file_path"], row_num, name, row[name])
            for row_num, row in enumerate(rows, 1)
            for name in non_empty_columns
        ]
    assert collect_rows(backoffice.ingest_latest_extract(spark, folder)) == sort_rows(
        expected
    )


def test_ingest_csv_directory(spark, folder):
    member_records = [
        pair
        for file in find_matching_files(folder, r"wholesale/.*\.csv")
        for pair in read_csv_records(file, rename=snake_name)
    ]
    expected = []
    for member, pairs in group_rows(member_records, lambda pair: pair[0]).items():
        for column in {name for _, record in pairs for name in record}:
            is_timestamp = column.endswith("_at")
            values = [
                value
                for _, row in pairs
                if (
                    value := parse_or_none(
                        instant if is_timestamp else str, row.get(column)
                    )
                )
            ]
            expected.append(
                (
                    f"b2b_{member[:-4]}",
                    column,
                    len(pairs),
                    len(values),
                    len(set(values)),
                    is_timestamp,
                )
            )
    assert collect_rows(backoffice.ingest_csv_directory(spark, folder)) == sort_rows(
        expected
    )


def test_normalize_file_headers(spark, folder):
    counts = Counter()
    for file in find_matching_files(folder, r".*\.(csv|csv\.gz|zip)"):
        path = file["file_path"]
        separator = (
            "|"
            if path.startswith("marketing/")
            else ";" if path.endswith("/split.csv") else ","
        )
        for reader in open_csv_readers(file, separator).values():
            counts.update(
                (path.partition("/")[0], name) for name in set(reader.fieldnames or ())
            )
    actual = collect_rows(
        backoffice.normalize_file_headers(spark, folder),
        "top_folder",
        "raw_header",
        "header_count",
    )
    assert actual == sort_rows((*key, count) for key, count in counts.items())


def test_approx_unique_users_is_close_to_exact_count(spark, folder):
    exact_rows = collect_rows(
        connect_duckdb(folder).sql(EXACT_ROLLING_REACH).to_arrow_table()
    )
    for estimated, exact in zip(
        collect_rows(web.approx_unique_users(spark, folder)), exact_rows, strict=True
    ):
        assert estimated[:3] == exact[:3] and estimated[3:] == pytest.approx(
            exact[3:], rel=0.05
        )


def test_price_model_beats_median_rate_baseline_on_holdout(spark, folder):
    rows = collect_rows(
        realestate.listing_price_model(spark, folder),
        "is_holdout",
        "price",
        "size",
        "predicted_price",
    )
    rate = statistics.median(
        price / size for is_holdout, price, size, _ in rows if not is_holdout
    )
    model_error = statistics.median(
        abs(predicted / price - 1)
        for is_holdout, price, _, predicted in rows
        if is_holdout
    )
    baseline_error = statistics.median(
        abs(size * rate / price - 1)
        for is_holdout, price, size, _ in rows
        if is_holdout
    )
    assert model_error <= 0.8 * baseline_error


@pytest.mark.parametrize(("sample", "least_area"), [("sf0.01", 0.6), ("sf0.1", 0.73)])
def test_lead_conversion_model_meets_minimum_auc_on_holdout(
    spark, sample_lakes, sample, least_area
):
    holdout_df = crm.lead_conversion_model(spark, str(sample_lakes / sample)).where(
        "is_holdout"
    )
    scores = group_rows(
        collect_rows(holdout_df, "converted", "score"), lambda row: row[0]
    )
    pairwise_concordance = [
        (pos > neg) + (pos == neg) / 2
        for _, pos in scores[True]
        for _, neg in scores[False]
    ]
    assert statistics.fmean(pairwise_concordance) >= least_area
