"""Incremental secret scanning backed by a ledger of content-addressed blobs, using only Spark SQL functions.

A version history contains the same text under many paths and versions. Each text is keyed by its SHA-256, and the
ledger records which rule versions have scanned it and their findings. A run scans only the (blob, rule version)
pairs missing from the ledger, then joins all findings back to every row that contains the blob.
"""

import codecs
import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    create_map,
    decode,
    encode,
    first,
    flatten,
    inline,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from tallyhouse.llm.columns import let, null_to_empty
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.sizing import broadcast_if_small
from tallyhouse.storage import Location

PLACEHOLDER = "[REDACTED]"
_SPANS_TYPE = "array<struct<start: long, end: long, kind: string>>"
_LEDGER_SCHEMA = """blob binary, rule_versions array<string>,
    findings array<struct<rule_version: string, start: long, end: long>>"""


@dataclass(frozen=True)
class SecretRule:
    """A Java regular expression whose capture ``group`` is the secret. The group must end where the match ends.

    Matches are leftmost and non-overlapping. Those whose secret is shorter than ``min_length`` are then dropped.
    A span covers only the secret. With ``whole_match`` it also covers the matched prefix, such as ``token = "``.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """An identifier derived from the rule definition, so that editing a rule triggers a rescan."""
        definition = repr((self.kind, self.pattern, self.group, self.min_length))
        suffix = "+whole" if self.whole_match else ""
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}{suffix}"


# Generic secrets: values assigned to credential-like names, access key IDs and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
# Credentials with a published format.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    SecretRule("github_token", "gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", "xox[abprs]-[A-Za-z0-9-]{20,}"),
    SecretRule("bearer", r"Bearer\x20++([A-Za-z0-9._~+/-]{20,}+=*)", 1),
    SecretRule("url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", 1),
)
STANDARD_RULES = BASE_RULES + FORMAT_RULES


class ScanLedger:
    """An append-only Parquet table of scan results. It stores hashes and offsets, never the secrets themselves.

    Rule versions and their findings are written in the same row, so an interrupted run never records a blob
    without its findings. A blob recorded by two runs is reported once.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Sequence[SecretRule] = STANDARD_RULES,
    ):
        self._spark = spark
        self._path = path
        self._rules = rules
        Location(spark, path).make_folder()

    def entries(self) -> DataFrame:
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(self._path)

    def scan(self, df: DataFrame) -> DataFrame:
        """Update the ledger and add a ``secrets`` column, replacing any existing column of that name.

        ``secrets`` is a sorted array of (``start``, ``end``, ``kind``) spans, in code points with the end exclusive.
        Only ``text`` is read, so any columns may identify path and version. Null text has no secrets, and duplicate
        rows are preserved.
        """
        self._scan_blobs(self._unseen(df)).write.mode("append").parquet(self._path)
        hashed_df = df.select(struct("*").alias("row"), _content_hash().alias("blob"))
        secrets = coalesce("secrets", array().cast(_SPANS_TYPE))
        joined_df = lookup(hashed_df, self._findings(), ["blob"])
        return joined_df.select(
            col("row").withField("secrets", secrets).alias("row")
        ).select("row.*")

    def _unseen(self, df: DataFrame) -> DataFrame:
        """Return one row per ``blob`` that needs scanning, with its ``text`` and pending ``rule_versions``."""
        current_versions = lit([rule.version for rule in self._rules])
        blobs_df = df.select(
            _content_hash().alias("blob"), null_to_empty("text").alias("text")
        )
        ledger_df = self.entries()
        if ledger_df.isEmpty():
            return blobs_df.dropDuplicates(["blob"]).withColumn(
                "rule_versions", current_versions
            )
        scanned_df = ledger_df.groupBy("blob").agg(
            flatten(collect_set("rule_versions")).alias("seen")
        )

        def filter_pending(distinct_df: DataFrame) -> DataFrame:
            pending_versions = coalesce(
                array_except(current_versions, "seen"), current_versions
            )
            joined_df = distinct_df.join(scanned_df, "blob", "left")
            return joined_df.withColumn("rule_versions", pending_versions).where(
                size("rule_versions") > 0
            )

        # When few blobs are pending, a broadcast semi join avoids shuffling the text of all the others.
        keys_df = broadcast_if_small(
            filter_pending(blobs_df.select("blob").distinct()).select("blob")
        )
        return filter_pending(
            (
                blobs_df
                if keys_df is None
                else blobs_df.join(keys_df, "blob", "left_semi")
            ).dropDuplicates(["blob"])
        )

    def _scan_blobs(self, blobs_df: DataFrame) -> DataFrame:
        """Scan blobs and return ledger rows. The input is partitioned by blob, so summing offsets needs no shuffle."""
        matches = flatten(array_compact(array(*map(_find_matches, self._rules))))
        exploded_df = blobs_df.select(
            "blob", "rule_versions", posexplode_outer(matches).alias("number", "match")
        )
        end = F.sum("match.advance").over(
            Window.partitionBy("blob", "match.rule_version").orderBy("number")
        )
        start = col("end") - col("match.length")
        finding = when(
            col("match.counts"),
            struct("match.rule_version", start.alias("start"), "end"),
        )
        by_blob = exploded_df.withColumn("end", end).groupBy("blob")
        return by_blob.agg(
            first("rule_versions").alias("rule_versions"),
            collect_list(finding).alias("findings"),
        )

    def _findings(self) -> DataFrame:
        """Return the ``secrets`` of each blob that has findings under the current rules."""
        kind_map = create_map(
            *(lit(item) for rule in self._rules for item in (rule.version, rule.kind))
        )
        findings_df = (
            self.entries()
            .select("blob", inline("findings"))
            .withColumn("kind", kind_map[col("rule_version")])
        )
        spans = sort_array(collect_set(struct("start", "end", "kind")))
        return (
            findings_df.where(col("kind").isNotNull())
            .groupBy("blob")
            .agg(spans.alias("secrets"))
        )


def redact(text: Column, secrets: Column, placeholder: str = PLACEHOLDER) -> Column:
    """Replace each group of overlapping or adjacent spans in ``text`` with one placeholder. Nulls are preserved.

    With starts and ends sorted independently, a gap between spans occurs wherever a start exceeds the previous end.
    Gaps are sliced from the UTF-32 encoding, which gives constant-time access to any code point.
    """

    def join_gaps(bound: Column) -> Column:
        def extract_gap(start: Column, index: Column) -> Column:
            end = bound["gap_ends"][index]
            is_boundary = (index == 0) | (index == size(bound["gap_ends"]) - 1)
            chunk = substring(
                bound["wide"],
                (4 * start + 1).cast("int"),
                (4 * (end - start)).cast("int"),
            )
            return when(
                (end > start) | is_boundary,
                decode(concat(lit(codecs.BOM_UTF32_BE), chunk), "UTF-32"),
            )

        return array_join(transform(bound["gap_starts"], extract_gap), placeholder)

    bindings = struct(
        encode(text, "UTF-32").alias("wide"),
        array_prepend(sort_array(secrets["end"]), lit(0).cast("long")).alias(
            "gap_starts"
        ),
        array_append(sort_array(secrets["start"]), length(text).cast("long")).alias(
            "gap_ends"
        ),
    )
    return when(size(secrets) > 0, let(bindings, join_gaps)).otherwise(text)


def _content_hash() -> Column:
    return unhex(sha2(null_to_empty("text"), 256))


def _find_matches(rule: SecretRule) -> Column:
    """Return each match's span length and end offset relative to the previous match's end, or null if none match."""
    text, pattern = col("text"), lit(rule.pattern)
    segments = arrays_zip(
        split(text, rule.pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("whole"),
        regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )

    def build_match(segment: Column) -> Column:
        return struct(
            lit(rule.version).alias("rule_version"),
            (length(segment["gap"]) + length(segment["whole"])).alias("advance"),
            length(segment["whole" if rule.whole_match else "secret"]).alias("length"),
            (length(segment["secret"]) >= rule.min_length).alias("counts"),
        )

    needs_scan = array_contains("rule_versions", rule.version) & text.rlike(
        rule.pattern
    )
    return when(
        needs_scan,
        transform(F.filter(segments, lambda x: x["whole"].isNotNull()), build_match),
    )
