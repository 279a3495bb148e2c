"""Store token IDs in raw binary shards, with a minimal perfect hash index for constant-time lookup by key.

A store is a directory on any file system accessible to both Spark and ``pyarrow.fs``:

- ``shards/<n>.ids``: raw little-endian token IDs. Taking shards in order of ``n``, documents are sorted by ``doc_id``.
- ``index/<n>.npz``: a perfect hash of one hash partition's keys, with a fingerprint and token location per slot.
- ``contents/``: a Parquet table of the stored keys, from which the index is built.
- ``store.json``: the token ID width and partition count. It is written last, so only a complete store can be opened.

Tasks write to a temporary file and then rename it. A retried task writes the same bytes, so retries are idempotent.
"""

import io
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby, pairwise
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftrightunsigned, spark_partition_id, xxhash64

from tallyhouse.llm.batches import to_binary_array, lengths_to_offsets, find_run_offsets
from tallyhouse.llm.columns import null_to_empty
from tallyhouse.llm.perfect_hash import PerfectHash, hash_keys
from tallyhouse.llm.runtime import BATCH_BYTES, prepare_python_workers, materialize
from tallyhouse.llm.tokens import TOKEN_ID_DTYPE, Encoding
from tallyhouse.operators.sizing import cores
from tallyhouse.storage import Location

KEYS_PER_PARTITION = 2**16
# The fingerprint is a bijective hash of the key, so lookups never return false positives.
_SLOT_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("shard", "<u4"),
        ("offset", "<u8"),
        ("start", "<u8"),
        ("n_tokens", "<u4"),
    ]
)
_LOCATION_FIELDS = _SLOT_DTYPE.names[1:]


@dataclass(frozen=True)
class TokenStore:
    """A persisted token store. Use :meth:`read` for bulk reads in Spark, or ``store[doc_id]`` for point lookups."""

    uri: str
    id_type: str
    parts: int
    n_documents: int
    n_tokens: int
    build: str

    @classmethod
    def write(
        cls,
        documents_df: DataFrame,
        path: str,
        encoding: Encoding,
        shards: int | None = None,
    ) -> "TokenStore":
        """Tokenize ``documents_df`` into a new or empty directory, by default with one shard per shuffle partition.

        Only ``doc_id`` and ``text`` are read. Null or empty text is encoded as just the end token. Duplicate keys
        keep the text that sorts first, and rows with a null key are dropped. Empty input produces an empty store.
        """
        output_dir = Location(documents_df.sparkSession, path)
        if output_dir.children():
            raise FileExistsError(f"{path} is not empty.")
        prepare_python_workers(documents_df.sparkSession)
        uri = output_dir.uri()
        contents_df = materialize(
            _write_shards(documents_df, uri, encoding, shards), f"{path}/contents"
        )
        shard_totals = sorted(
            contents_df.groupBy("shard").agg(F.count("*"), F.sum("n_tokens")).collect()
        )
        shard_ids, n_documents, n_tokens = (
            np.array(shard_totals, np.int64).reshape(-1, 3).T
        )
        n_partitions = max(
            -(-n_documents.sum().item() // KEYS_PER_PARTITION), cores(documents_df)
        )
        store = cls(
            uri,
            encoding.stored_type,
            n_partitions,
            n_documents.sum().item(),
            n_tokens.sum().item(),
            uuid.uuid4().hex,
        )
        store._write_index(contents_df, shard_ids, lengths_to_offsets(n_tokens))
        metadata = {name: value for name, value in vars(store).items() if name != "uri"}
        output_dir.child("store.json").publish(json.dumps(metadata).encode())
        return store

    @classmethod
    def open(cls, uri: str) -> "TokenStore":
        """Open the store at a URI or an absolute path. No Spark session is required."""
        with _open(f"{uri}/store.json") as file:
            return cls(uri, **json.loads(file.read()))

    def __getitem__(self, doc_id: int) -> np.ndarray:
        """Return a document's token IDs using one index lookup and one range read."""
        key = np.array([doc_id], "<i8")
        spark_hash = xxhash.xxh64_intdigest(key.tobytes(), seed=42)
        _, slots = self._locate((spark_hash >> 1) % self.parts, key)
        if not len(slots):
            raise KeyError(doc_id)
        return self._read_ids(*slots[["shard", "offset", "n_tokens"]].item())

    def keys(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{unquote(self.uri)}/contents").select("doc_id")

    def read(self, keys_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each distinct stored ``doc_id`` in ``keys_df``.

        ``start`` is the token count of all preceding documents, and ``ids`` are little-endian unsigned 32-bit integers.
        """

        def locate_keys(part: tuple, requested: pa.Table) -> pa.Table:
            matched_keys, slots = self._locate(
                part[0].as_py(), requested["doc_id"].to_numpy()
            )
            return pa.table(
                {
                    "doc_id": matched_keys,
                    **{name: slots[name].astype(np.int64) for name in _LOCATION_FIELDS},
                }
            )

        def fetch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                shard = batch["shard"].to_numpy()
                offset = batch["offset"].to_numpy()
                cum_tokens = lengths_to_offsets(batch["n_tokens"].to_numpy())
                # Coalesce contiguous documents into a single read of bounded size.
                run_offsets = find_run_offsets(
                    shard,
                    offset - cum_tokens[:-1],
                    cum_tokens[:-1] * TOKEN_ID_DTYPE.itemsize // BATCH_BYTES,
                )
                for start, end in pairwise(run_offsets):
                    ids = self._read_ids(
                        shard[start], offset[start], cum_tokens[end] - cum_tokens[start]
                    )
                    metadata = batch[start:end].select(["doc_id", "start", "n_tokens"])
                    yield metadata.append_column(
                        "ids",
                        to_binary_array(
                            ids, cum_tokens[start : end + 1] - cum_tokens[start]
                        ),
                    )

        prepare_python_workers(keys_df.sparkSession)
        requested_df = (
            keys_df.select(col("doc_id").cast("long"))
            .dropna()
            .distinct()
            .withColumn("part", self._part())
        )
        locations_df = requested_df.groupBy("part").applyInArrow(
            locate_keys,
            ", ".join(f"{name} long" for name in ("doc_id", *_LOCATION_FIELDS)),
        )
        sorted_df = locations_df.repartition(self.parts, "shard").sortWithinPartitions(
            "shard", "offset"
        )
        return sorted_df.mapInArrow(
            fetch_tokens, "doc_id long, start long, n_tokens long, ids binary"
        )

    def _part(self) -> Column:
        return shiftrightunsigned(xxhash64("doc_id"), 1) % self.parts

    def _write_index(
        self, contents_df: DataFrame, shard_ids: np.ndarray, shard_starts: np.ndarray
    ) -> None:
        def write_partition(part: tuple, entries: pa.Table, _: pa.Table) -> pa.Table:
            keys, shard, offset, n_tokens = (
                entries[name].to_numpy() for name in contents_columns
            )
            perfect_hash = PerfectHash.build(keys)
            start = shard_starts[np.searchsorted(shard_ids, shard)] + offset
            slots = np.empty(len(keys), _SLOT_DTYPE)
            slots[perfect_hash.slots(keys)] = np.rec.fromarrays(
                [hash_keys(keys, 0), shard, offset, start, n_tokens], _SLOT_DTYPE
            )
            buffer = io.BytesIO()
            np.savez(
                buffer,
                level_sizes=perfect_hash.level_sizes,
                bits=perfect_hash.bits,
                slots=slots,
            )
            with _open_atomic_writer(self._index_file(part[0].as_py())) as file:
                file.write(buffer.getvalue())
            return pa.table({"n_keys": [len(keys)]})

        # Write a file for empty partitions too, so that a missing file is always an error.
        contents_columns = contents_df.columns
        partitions_df = contents_df.sparkSession.range(self.parts).toDF("part")
        cogrouped = (
            contents_df.withColumn("part", self._part())
            .groupBy("part")
            .cogroup(partitions_df.groupBy("part"))
        )
        cogrouped.applyInArrow(write_partition, "n_keys long").write.format(
            "noop"
        ).mode("overwrite").save()

    def _index_file(self, part: int) -> str:
        return f"{self.uri}/index/{part:07d}.npz"

    def _locate(self, part: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``keys`` in an index partition and return the matching keys and their slots."""
        perfect_hash, slots = _load_index_partition(self, part)
        slot_indices = perfect_hash.slots(keys)
        keys = keys[slot_indices >= 0]
        candidates = slots[slot_indices[slot_indices >= 0]]
        is_match = candidates["fingerprint"] == hash_keys(keys, 0)
        return keys[is_match], candidates[is_match]

    def _read_ids(self, shard: int, offset: int, count: int) -> np.ndarray:
        itemsize = np.dtype(self.id_type).itemsize
        with _open(_shard_path(self.uri, shard)) as file:
            return np.frombuffer(
                file.read_at(count * itemsize, offset * itemsize), self.id_type, count
            ).astype(TOKEN_ID_DTYPE)


def _write_shards(
    documents_df: DataFrame, uri: str, encoding: Encoding, shards: int | None
) -> DataFrame:
    """Write one shard per ``doc_id`` range partition and return the location of each document."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_batches in groupby(
            batches, lambda batch: batch["shard"][0].as_py()
        ):
            n_written = 0
            with _open_atomic_writer(_shard_path(uri, shard)) as file:
                for batch in _deduplicate_sorted_batches(shard_batches):
                    ids, offsets = encoding.encode(batch["text"])
                    file.write(ids)
                    locations = batch.select(["doc_id", "shard"]).append_column(
                        "offset", pa.array(n_written + offsets[:-1])
                    )
                    yield locations.append_column(
                        "n_tokens", pa.array(np.diff(offsets))
                    )
                    n_written += len(ids)

    texts_df = documents_df.select(
        col("doc_id").cast("long"), null_to_empty("text").alias("text")
    ).dropna(subset="doc_id")
    partitioned_df = (
        texts_df.repartitionByRange(shards, "doc_id")
        if shards
        else texts_df.repartitionByRange("doc_id")
    )
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text").withColumn(
        "shard", spark_partition_id().cast("long")
    )
    return sorted_df.mapInArrow(
        write_partition, "doc_id long, shard long, offset long, n_tokens long"
    )


def _deduplicate_sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    previous_key = None
    for batch in batches:
        keys = batch["doc_id"].to_numpy()
        yield batch.filter(
            np.concatenate([[keys[0] != previous_key], keys[1:] != keys[:-1]])
        )
        previous_key = keys[-1]


@lru_cache(maxsize=32)
def _load_index_partition(
    store: TokenStore, part: int
) -> tuple[PerfectHash, np.ndarray]:
    with _open(store._index_file(part)) as file, np.load(
        io.BytesIO(file.read())
    ) as arrays:
        return PerfectHash(arrays["level_sizes"], arrays["bits"]), arrays["slots"]


def _shard_path(uri: str, shard: int) -> str:
    return f"{uri}/shards/{shard:07d}.ids"


def _open(uri: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(path)


@contextmanager
def _open_atomic_writer(uri: str) -> Iterator[pa.NativeFile]:
    fs, path = FileSystem.from_uri(uri)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs.create_dir(path.rpartition("/")[0])
    with fs.open_output_stream(temp_path) as file:
        yield file
    fs.move(temp_path, path)
