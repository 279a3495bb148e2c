"""Extract the main text of web pages using a per-host wrapper inferred from all of the host's pages.

Classes and ids are first counted by host, and page-specific ones, such as anchors, are excluded from the labels. A
wrapper therefore grows with the structure that a host's pages share, and no size limit is applied.

Each task aligns the pages it reads, and only these partial wrappers are shuffled. They are merged in two stages to
handle skew, so even a host with a third of all pages is spread over many tasks.

Text frequencies are aggregated separately, by host and slot over all pages. A wrapper receives a summary per slot,
and a page receives only the counts of its own texts, so no task holds all the texts of a host.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import groupby, islice, starmap

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    explode,
    isnotnull,
    least,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    sequence,
    sort_array,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
)

from tallyhouse.llm.articles import MIN_PAGES_FOR_LITERAL, extract_article_text
from tallyhouse.llm.columns import null_to_empty
from tallyhouse.llm.html_tokens import Node, collect_label_names, parse_page
from tallyhouse.llm.runtime import (
    prepare_python_workers,
    get_shuffle_partitions,
    materialize,
)
from tallyhouse.llm.wrappers import (
    Pattern,
    Recurrence,
    iter_keyed_blocks,
    iter_keyed_slots,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.sizing import broadcast_if_small

# A name is stable if it appears on enough pages for a text to recur under it, or on this share of a small host's pages.
_MIN_STABLE_NAME_SHARE = 0.05
# Templates (names plus wrapper) longer than this are sent once per task instead of per page. Results are unaffected.
_CHARS_PER_ROW = 2**16
_SALT_BUCKETS = 32
_HOSTS_PER_BATCH = 100
_TEXTS_PER_BATCH = 10_000


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer the ``wrapper`` and stable ``names``, as JSON, for each ``host`` with multiple pages.

    Output rows with a null host hold the ``pages`` count for each ``text`` key that occurs more than once in a slot.
    Reads the ``url`` and ``html`` columns.
    """
    prepare_python_workers(pages.sparkSession)
    return _infer_wrappers_and_texts(_select_pages_with_host(pages))[0]


def extract_articles(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for every row, with one block per line.

    ``wrappers`` are inferred from ``pages`` by default; pass those of an earlier crawl to skip inference.
    Null or empty ``html`` yields an empty text. If a page has no host or does not match its host's wrapper, extraction
    falls back to the page's own structure. Duplicate rows are preserved, and other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, trees in _parse_batches(batches):
            rows = zip(_iter_rows([batch], "host", "counts"), trees, strict=True)
            texts = [
                extract_article_text(_annotate_page_counts(tree, host, counts), wrapper)
                for (host, counts), (tree, wrapper) in rows
            ]
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    prepare_python_workers(pages.sparkSession)
    if wrappers is None:
        wrappers, page_texts = _infer_wrappers_and_texts(_select_pages_with_host(pages))
    else:
        page_texts = _extract_page_texts(
            _with_templates(_select_pages_with_host(pages), _select_templates(wrappers))
        )
    counts = materialize(_collect_counts_by_page(page_texts, wrappers))
    host_pages = pages.select(
        "page_id",
        "url",
        null_to_empty("html").alias("html"),
        _extract_host(),
        _page_key(),
    )
    schema = pages.select(
        "page_id", "url", col("html").cast("string").alias("text")
    ).schema
    pages_with_counts = lookup(
        host_pages, broadcast_if_small(counts) or counts, ["page"]
    )
    return _with_templates(pages_with_counts, _select_templates(wrappers)).mapInArrow(
        extract, schema
    )


def _infer_wrappers_and_texts(host_pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the result of :func:`infer_wrappers` and the per-page texts used to compute it."""
    names = materialize(_lasting_names(host_pages))
    pages_with_names = _with_templates(host_pages, names)
    page_texts = materialize(_extract_page_texts(pages_with_names))
    counts = materialize(_count_texts(page_texts))
    wrappers = _with_summaries(_build_host_wrappers(pages_with_names), counts).join(
        names, "host"
    )
    repeated_texts = counts.where("text IS NOT NULL").select("text", "pages")
    return (
        materialize(wrappers.unionByName(repeated_texts, allowMissingColumns=True)),
        page_texts,
    )


def _select_templates(wrappers: DataFrame) -> DataFrame:
    return wrappers.where("host IS NOT NULL").select("host", "names", "wrapper")


def _select_pages_with_host(pages: DataFrame) -> DataFrame:
    return pages.select(_extract_host(), _page_key(), "html").where(
        "host <> '' AND html <> ''"
    )


def _extract_host() -> Column:
    return lower(regexp_extract("url", r"^[^/?#]*//(?:[^/?#@]*@)?([^/?#:]+)", 1)).alias(
        "host"
    )


def _page_key() -> Column:
    return xxhash64("url", "html").alias("page")


def _iter_rows(batches: Iterable[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    """Yield the values of ``columns`` for each row. Missing columns are filled with nulls."""
    for batch in batches:
        yield from zip(
            *(
                batch[c].to_pylist() if c in batch.schema.names else [None] * len(batch)
                for c in columns
            )
        )


def _to_record_batches(
    rows: Iterator[tuple], size: int, **types: pa.DataType
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, size)):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, pa.struct(types)))


def _lasting_names(host_pages: DataFrame) -> DataFrame:
    """Return the stable ``names`` of each multi-page ``host``. Each page also emits a null name to count the total."""

    def count_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = _iter_rows([batch], "host", "html")
            counts = Counter(
                (host, name)
                for host, page in pages
                for name in (None, *collect_label_names(page))
            )
            rows = ((*key, count) for key, count in counts.items())
            yield from _to_record_batches(
                rows, len(counts), host=pa.string(), name=pa.string(), pages=pa.int64()
            )

    partial_counts = host_pages.select("host", "html").mapInArrow(
        count_names, "host string, name string, pages long"
    )
    counts = materialize(
        partial_counts.groupBy("host", "name").agg(F.sum("pages").alias("pages"))
    )
    totals = counts.where("name IS NULL AND pages > 1").selectExpr(
        "host", "pages AS total"
    )
    is_stable = col("pages") >= least(
        lit(MIN_PAGES_FOR_LITERAL), _MIN_STABLE_NAME_SHARE * col("total")
    )
    stable_names = lookup(counts, totals, ["host"], "inner").where(is_stable)
    return stable_names.groupBy("host").agg(
        to_json(sort_array(collect_list("name"))).alias("names")
    )


def _with_templates(host_pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Join each page to its host's template, as input for :func:`_parse_batches`.

    A large template is instead sent as a row with null ``html``, sorted before its host's pages in every partition.
    """
    is_large = sum(map(length, templates.drop("host").columns)) > _CHARS_PER_ROW
    small_templates = templates.where(~is_large)
    large_templates = templates.where(is_large)
    rows = lookup(
        host_pages, broadcast_if_small(small_templates) or small_templates, ["host"]
    )
    if large_templates.isEmpty():
        return rows
    num_buckets = get_shuffle_partitions(host_pages)
    replicated_templates = large_templates.withColumn(
        "lot", explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    rows = rows.withColumn("lot", pmod("page", lit(num_buckets))).unionByName(
        replicated_templates, allowMissingColumns=True
    )
    return rows.repartition("lot").sortWithinPartitions("host", isnotnull("html"))


def _parse_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Iterator[tuple]]]:
    """Yield each batch's pages with their (tree, wrapper) pairs. Consume the pairs before reading the next batch."""
    last_host, template = None, (None, None)

    @lru_cache(maxsize=_HOSTS_PER_BATCH)
    def load_template(
        names: str | None, wrapper: str | None
    ) -> tuple[set[str] | None, Pattern | None]:
        return names and set(json.loads(names)), wrapper and Pattern.from_json(wrapper)

    def iter_trees(batch: pa.RecordBatch) -> Iterator[tuple[Node, Pattern | None]]:
        nonlocal last_host, template
        for host, page, *template_json in _iter_rows(
            [batch], "host", "html", "names", "wrapper"
        ):
            if page is None:
                last_host, template = host, load_template.__wrapped__(*template_json)
            else:
                names, wrapper = (
                    template if host == last_host else load_template(*template_json)
                )
                yield parse_page(page, names), wrapper

    for batch in batches:
        yield batch.drop_columns("html").filter(batch["html"].is_valid()), iter_trees(
            batch
        )


def _extract_page_texts(pages_with_names: DataFrame) -> DataFrame:
    """Return one row per ``page``, ``slot`` and ``text`` key, with the ``host`` and the text length in ``chars``."""

    def iter_text_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch, trees in _parse_batches(batches):
            for (host, page), (tree, _) in zip(
                _iter_rows([batch], "host", "page"), trees, strict=True
            ):
                yield from {
                    (host, page, slot_key, text_key, len(block.text))
                    for slot_key, text_key, block in iter_keyed_blocks(host, tree)
                }

    def extract_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        int_fields = dict.fromkeys(["page", "slot", "text", "chars"], pa.int64())
        return _to_record_batches(
            iter_text_rows(batches), _TEXTS_PER_BATCH, host=pa.string(), **int_fields
        )

    return pages_with_names.mapInArrow(
        extract_texts, "host string, page long, slot long, text long, chars long"
    )


def _count_texts(page_texts: DataFrame) -> DataFrame:
    """Count ``pages`` per ``slot`` and ``text``. A slot's single-page ``texts`` are aggregated under a null key."""
    counts = page_texts.groupBy("host", "slot", "text", "chars").agg(
        F.count("*").alias("pages")
    )
    grouped = counts.groupBy(
        "host", "slot", "pages", when(col("pages") > 1, col("text")).alias("text")
    )
    return grouped.agg(F.count("*").alias("texts"), F.sum("chars").alias("chars"))


def _with_summaries(wrappers: DataFrame, counts: DataFrame) -> DataFrame:
    """Add a text frequency summary to every slot in the ``wrapper`` of each ``host``."""

    def summarise_wrapper(
        host: str, wrapper_json: str, slot_stats: list[list[int]] | None
    ) -> tuple[str, str]:
        wrapper = Pattern.from_json(wrapper_json)
        stats_by_slot = defaultdict(list)
        for key, *stats in slot_stats or ():
            stats_by_slot[key].append(stats)
        for key, slot in iter_keyed_slots(host, wrapper):
            slot.summary = Recurrence.of(stats_by_slot[key], slot.pages)
        return host, wrapper.to_json()

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = starmap(
            summarise_wrapper, _iter_rows(batches, "host", "wrapper", "tallies")
        )
        return _to_record_batches(
            rows, _HOSTS_PER_BATCH, host=pa.string(), wrapper=pa.string()
        )

    histogram = counts.groupBy("host", "slot", "pages").agg(
        F.sum("texts").alias("texts"), F.sum("chars").alias("chars")
    )
    stats_by_host = histogram.groupBy("host").agg(
        collect_list(array("slot", "pages", "texts", "chars")).alias("tallies")
    )
    return wrappers.join(stats_by_host, "host", "left").mapInArrow(
        summarise_batches, wrappers.schema
    )


def _collect_counts_by_page(page_texts: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return ``counts`` per ``page`` as JSON: a (text key, page count) pair for each text shared with other pages."""
    repeated_texts = wrappers.select("text", "pages")
    shared_texts = lookup(
        page_texts.select("page", "text"), repeated_texts, ["text"], "inner"
    )
    return shared_texts.groupBy("page").agg(
        to_json(collect_set(array("text", "pages"))).alias("counts")
    )


def _annotate_page_counts(page: Node, host: str | None, counts: str | None) -> Node:
    """Set the page count on each text block in place and return the page."""
    page_counts = dict(json.loads(counts or "[]"))
    for _, text_key, block in iter_keyed_blocks(host or "", page):
        block.pages = page_counts.get(text_key, 1)
    return page


def _build_host_wrappers(pages_with_names: DataFrame) -> DataFrame:
    """Build one ``wrapper`` per ``host``."""

    def align_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, trees in _parse_batches(batch.sort_by("host") for batch in batches):
            patterns = (Pattern.of(tree, with_texts=False) for tree, _ in trees)
            yield from _align_by_host(
                zip(batch["host"].to_pylist(), patterns, strict=True)
            )

    def align_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _align_by_host(
            (host, Pattern.from_json(wrapper_json))
            for host, wrapper_json in _iter_rows(batches, "host", "wrapper")
        )

    schema = "host string, wrapper string"
    wrappers = pages_with_names.mapInArrow(align_pages, schema)
    for keys in (["host", pmod(spark_partition_id(), _SALT_BUCKETS)], ["host"]):
        repartitioned = (
            wrappers.withColumn("lot", xxhash64(*keys))
            .repartition("lot")
            .sortWithinPartitions("host")
        )
        wrappers = repartitioned.mapInArrow(align_wrappers, schema)
    return wrappers


def _merge_wrappers(wrapper: Pattern, other: Pattern) -> Pattern:
    wrapper.absorb(other)
    return wrapper


def _align_by_host(wrappers: Iterable[tuple[str, Pattern]]) -> Iterator[pa.RecordBatch]:
    """Merge consecutive wrappers with the same host into one row."""
    host_groups = groupby(wrappers, lambda pair: pair[0])
    rows = (
        (host, reduce(_merge_wrappers, (partial for _, partial in group)).to_json())
        for host, group in host_groups
    )
    return _to_record_batches(
        rows, _HOSTS_PER_BATCH, host=pa.string(), wrapper=pa.string()
    )
