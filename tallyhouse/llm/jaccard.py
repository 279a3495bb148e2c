"""An exact Jaccard self-join on word shingles, using T-occurrence search in a sharded inverted index.

1. Deduplicate documents with the same shingle set into one *node*.
2. Prune nodes that share too few shingles with others to have any match. This removes most of a corpus.
3. Build posting lists for the remaining nodes, merging shingles with identical postings into one weighted list. A
   node's *prefix* is its shortest lists, just enough of them that every match must appear in at least one.
4. Compare each node with a few representative members of its prefix lists. This connects a cluster of
   near-duplicates in time linear in its size.
5. Only prefix lists that still span multiple components can change the result. Index their members in shards of
   bounded size, and query each shard that could contain a node's match from another component.

No step drops a candidate that could change the result. Shingles, sets and lists are compared by hashes of 64 bits
or more.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from tallyhouse.llm.batches import lengths_to_offsets
from tallyhouse.llm.columns import null_to_empty
from tallyhouse.llm.divide_skip import InvertedIndex, Record
from tallyhouse.llm.runtime import (
    prepare_python_workers,
    get_shuffle_partitions,
    materialize,
)
from tallyhouse.llm.shingles import (
    hash_shingle_sets,
    count_shared_shingles,
    build_shingle_sets,
)
from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import KeySet, lookup
from tallyhouse.operators.sizing import broadcast_if_small

SHINGLE_WORDS = 5
MIN_PERCENT = 75
SHINGLES_PER_BUCKET = 2_500_000
# Approximate number of posting list entries per shard and per query batch.
ENTRIES_PER_BLOCK = 50_000

_ROW_KEY_COLUMNS = ["doc_id", "content"]
_SET_KEY_COLUMNS = ["set_key", "set_check"]
_EDGE_COLUMNS = ["node", "other", "rank", "other_rank", "n_common", "n_union"]


class JaccardJoin:
    """Links documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    Only ``doc_id`` and ``text`` are read. A text with fewer words forms a single shingle; a null text or one without
    words matches nothing. Every row counts as a document, so repeated rows are duplicates of each other. A component's
    id is null only if it has no non-null ids. Empty input produces empty results.
    """

    def __init__(
        self,
        documents: DataFrame,
        percent: int = MIN_PERCENT,
        width: int = SHINGLE_WORDS,
    ):
        if not 0 < percent <= 100 or width < 1:
            raise ValueError(
                "The similarity must be from 1 to 100 percent, and a shingle at least one word."
            )
        prepare_python_workers(documents.sparkSession)
        self._documents = documents
        self._percent = percent
        self._width = width
        self._texts = documents.select(*_row_key(), null_to_empty("text").alias("text"))
        self._members = materialize(self._digested())
        nodes = aggregate(
            self._members.where("size > 0"),
            [*_SET_KEY_COLUMNS, "size"],
            least_id="min(doc_id)",
            doc_id="first(doc_id)",
            content="first(content)",
        )
        self._nodes = materialize(
            nodes.withColumn("node", monotonically_increasing_id())
        )
        self._records = materialize(
            self._listed(
                materialize(self._shingled(materialize(self._hopeful_nodes())))
            )
        )
        self._prefixes = self._records.select(
            "node", "size", "entries", inline("prefix")
        )

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles``, and the minimum ids in its component and with the same set."""
        labelled = self._labelled()
        return labelled.selectExpr(
            "doc_id",
            "size AS n_shingles",
            "component_id",
            "least_id AS representative_id",
        )

    def links(self) -> DataFrame:
        """Return all matching pairs of distinct sets by representative id, with their intersection and union sizes.

        Unlike :meth:`components`, both cost and output are quadratic in the size of a near-duplicate cluster.
        """
        edges = self._search_between(self._prefixes.withColumn("rank", col("node")))
        for endpoint in ("node", "other"):
            edges = lookup(
                edges,
                self._nodes.selectExpr(
                    f"node AS {endpoint}", f"least_id AS {endpoint}_id"
                ),
                [endpoint],
            )
        id_exprs = (
            "least(node_id, other_id) AS doc_id",
            "greatest(node_id, other_id) AS other_id",
        )
        return edges.selectExpr(*id_exprs, "n_common", "n_union")

    def deduplicated(self) -> DataFrame:
        """Return one row per component: the document with the minimum id, with its columns unchanged."""
        keep_expr = "bool_and(doc_id <=> component_id)"
        duplicate_keys = materialize(
            aggregate(
                self._labelled(), _ROW_KEY_COLUMNS, stays=keep_expr, rows="count(*)"
            ).where("rows > 1 OR NOT stays")
        )
        keyed = self._documents.select(struct("*").alias("row"), *_row_key())
        deduplicated_rows = (
            KeySet(duplicate_keys.where("stays").select(_ROW_KEY_COLUMNS))
            .members(keyed)
            .dropDuplicates(_ROW_KEY_COLUMNS)
        )
        return (
            KeySet(duplicate_keys.select(_ROW_KEY_COLUMNS))
            .others(keyed)
            .unionByName(deduplicated_rows)
            .select("row.*")
        )

    def _labelled(self) -> DataFrame:
        ranks = materialize(
            _rank_components(
                connected_components(
                    materialize(self._search_anchors()).select("node", "other")
                )
            )
        )
        effective_rank = coalesce("rank", "node")
        cross_edges = materialize(
            self._search_between(
                lookup(self._prefixes, ranks, ["node"]).withColumn(
                    "rank", effective_rank
                )
            )
        )
        merged = connected_components(cross_edges.select("rank", "other_rank")).toDF(
            "rank", "component"
        )

        nodes = lookup(
            lookup(self._nodes, ranks, ["node"]).withColumn("rank", effective_rank),
            merged,
            ["rank"],
        )
        nodes = materialize(
            nodes.select(
                *_SET_KEY_COLUMNS,
                "least_id",
                coalesce("component", "rank").alias("component"),
            )
        )
        labelled_nodes = lookup(
            nodes,
            aggregate(nodes, ["component"], component_id="min(least_id)"),
            ["component"],
        )
        return lookup(self._members, labelled_nodes, _SET_KEY_COLUMNS).withColumns(
            {name: coalesce(name, "doc_id") for name in ("component_id", "least_id")}
        )

    def _digested(self) -> DataFrame:
        """Compute the size and hash of each row's shingle set."""
        width = self._width

        def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                shingle_sets = build_shingle_sets(batch["text"], width)
                columns = [
                    batch["doc_id"],
                    batch["content"],
                    list(map(len, shingle_sets)),
                    *hash_shingle_sets(shingle_sets),
                ]
                yield pa.record_batch(
                    columns, names=[*_ROW_KEY_COLUMNS, "size", *_SET_KEY_COLUMNS]
                )

        return self._texts.mapInArrow(
            hash_batches,
            _build_long_schema(*_ROW_KEY_COLUMNS, "size", *_SET_KEY_COLUMNS),
        )

    def _hopeful_nodes(self) -> DataFrame:
        """Return candidate nodes that share enough shingles to match, each with a row key to look up its text."""
        total_shingles = self._nodes.agg(F.sum("size")).first()[0] or 0
        num_buckets = max(
            total_shingles // SHINGLES_PER_BUCKET, get_shuffle_partitions(self._texts)
        )
        nodes_with_counts = self._nodes.join(
            count_shared_shingles(self._texts, self._width, num_buckets), "set_key"
        )
        return nodes_with_counts.where(
            f"100 * n_shared >= {self._percent} * size"
        ).select("node", *_ROW_KEY_COLUMNS)

    def _shingled(self, nodes: DataFrame) -> DataFrame:
        width = self._width

        def shingle_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                shingle_sets = build_shingle_sets(batch["text"], width)
                shingle_lists = pa.ListArray.from_arrays(
                    lengths_to_offsets(list(map(len, shingle_sets))),
                    np.concatenate(shingle_sets),
                )
                yield pa.record_batch(
                    {"node": batch["node"], "shingles": shingle_lists}
                )

        texts = lookup(
            self._texts,
            broadcast_if_small(nodes) or nodes,
            _ROW_KEY_COLUMNS,
            "inner",
            nulls_match=True,
        )
        return (
            texts.select("node", "text")
            .distinct()
            .mapInArrow(shingle_batches, "node long, shingles array<long>")
        )

    def _listed(self, shingle_sets: DataFrame) -> DataFrame:
        """Build each node's shared weighted posting lists and its prefix.

        The overlap of two nodes is at most the weight of their shortest shared list plus that of all longer lists.
        The ``reach`` of a prefix list is the largest candidate set size for which this bound meets the threshold.
        """
        postings = shingle_sets.selectExpr(
            "node", "bigint(size(shingles)) AS size", "explode(shingles) AS hash"
        )
        posting_lists = aggregate(
            postings, ["hash"], length="count(*)", list="bit_xor(xxhash64(node))"
        ).where("length > 1")
        shared_postings = lookup(postings, posting_lists, ["hash"], "inner")
        longest_first = Window.partitionBy("node").orderBy(desc("length"), desc("list"))
        entries = aggregate(
            shared_postings, ["node", "size", "length", "list"], weight="count(*)"
        )
        max_size_expr = (
            f"(100 + {self._percent}) * rest DIV {self._percent} - size AS reach"
        )
        return aggregate(
            entries.withColumn("rest", F.sum("weight").over(longest_first)),
            ["node", "size"],
            entries="count(*)",
            weighted="collect_list(struct(list, weight))",
            prefix=f"collect_list(struct(list, {max_size_expr})) FILTER (WHERE 100 * rest >= {self._percent} * size)",
        )

    def _search_anchors(self) -> DataFrame:
        """Find edges to two anchors per prefix list: the member with the least unique text, and a random one."""
        anchor_expr = (
            "array(max(struct(reach / size, node)).node, min_by(node, xxhash64(node)))"
        )
        anchors = aggregate(self._prefixes, ["list"], anchors=anchor_expr)
        routes = lookup(self._prefixes, anchors, ["list"]).selectExpr(
            "node", "entries", "explode(anchors) AS shard"
        )
        routes = materialize(
            routes.where("node <> shard")
            .distinct()
            .withColumn("rank", lit(-1).cast("long"))
        )
        return self._search(
            routes.selectExpr("shard", "shard AS node", "shard AS rank").distinct(),
            routes,
        )

    def _search_between(self, prefixes: DataFrame) -> DataFrame:
        """Find an edge from each node to every higher ``rank`` that contains a match."""
        bounds = {
            "top": "max(rank)",
            "least_size": "min(size)",
            "most_reach": "max(reach)",
        }
        size_filter = "least_size <= reach AND size <= most_reach"
        candidate_filter = f"rank < top AND {size_filter}"
        multi_rank_lists = aggregate(
            prefixes, ["list"], bottom="min(rank)", **bounds
        ).where("bottom < top")
        candidates = materialize(
            lookup(prefixes, multi_rank_lists, ["list"], "inner").where(size_filter)
        )

        # Co-locate nodes near the same large component so that each query probes few shards.
        node_groups = aggregate(
            candidates, ["node", "rank", "entries"], home="max(top)"
        )
        shard_assignments = materialize(
            _assign_blocks(node_groups, "home").select(
                "node", "rank", xxhash64("home", "block").alias("shard")
            )
        )
        entries = candidates.drop(*bounds)
        shard_bounds = aggregate(
            lookup(entries, shard_assignments.drop("rank"), ["node"]),
            ["list", "shard"],
            **bounds,
        )
        routes = lookup(
            candidates.where(candidate_filter).drop(*bounds),
            shard_bounds,
            ["list"],
            "inner",
        ).where(candidate_filter)
        return self._search(
            shard_assignments,
            materialize(routes.select("node", "rank", "entries", "shard").distinct()),
        )

    def _search(self, shard_assignments: DataFrame, routes: DataFrame) -> DataFrame:
        """Build an index per ``shard`` from ``shard_assignments`` and query it with that shard's ``routes``."""
        percent = self._percent

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                edges = []
                for indexed, queries in zip(batch["indexed"], batch["queries"]):
                    index = InvertedIndex(
                        (Record(**fields) for fields in indexed.as_py()), percent
                    )
                    for query in (Record(**fields) for fields in queries.as_py()):
                        for other, n_common in index.matches(query):
                            n_union = query.size + other.size - n_common
                            edges.append(
                                (
                                    query.node,
                                    other.node,
                                    query.rank,
                                    other.rank,
                                    n_common,
                                    n_union,
                                )
                            )
                yield pa.record_batch(
                    list(np.array(edges, np.int64).reshape(-1, len(_EDGE_COLUMNS)).T),
                    names=_EDGE_COLUMNS,
                )

        records = self._records.selectExpr(
            "node", "size", "weighted.list AS lists", "weighted.weight AS weights"
        )
        collect_expr = f"collect_list(struct({', '.join(Record._fields)}))"
        shards = aggregate(
            lookup(shard_assignments, records, ["node"]),
            ["shard"],
            indexed=collect_expr,
        )
        query_batches = aggregate(
            lookup(_assign_blocks(routes, "shard"), records, ["node"]),
            ["shard", "block"],
            queries=collect_expr,
        )
        return (
            lookup(query_batches, shards, ["shard"])
            .select("indexed", "queries")
            .mapInArrow(search, _build_long_schema(*_EDGE_COLUMNS))
        )


def _row_key() -> list[Column]:
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("content"),
    ]


def _build_long_schema(*names: str) -> str:
    return ", ".join(f"{name} long" for name in names)


def _assign_blocks(nodes: DataFrame, key: str) -> DataFrame:
    """Hash each node to a ``block``, deriving the block count per ``key`` from its total posting list entries."""
    block_counts = aggregate(
        nodes, [key], blocks=f"ceil(sum(entries) / {ENTRIES_PER_BLOCK})"
    )
    return lookup(nodes, block_counts, [key]).withColumn(
        "block", pmod(xxhash64("node"), col("blocks"))
    )


def _rank_components(components: DataFrame) -> DataFrame:
    """Assign each node its component's ``rank``, which is higher for much larger components.

    Searches go from lower ranks to higher ones, so members of a large component need not issue any queries.
    The log-scaled size is stored in the high bits, which node ids never use.
    """
    ranks = aggregate(
        components,
        ["component"],
        rank="shiftleft(floor(log2(count(*))), 57) + max(component)",
    )
    return lookup(components, ranks, ["component"]).select("node", "rank")
