"""Corpus-wide lookups for every word, without shuffling one row per word.

Documents are hash-partitioned into shards of a few megabytes. A shard sends one request per
distinct key, so a key that appears in every document costs one row per shard. Spark groups the
requests by key bucket and joins the responses back to the shards. Rows with the same destination
are packed into one compressed Arrow block, which takes a few bytes per row instead of the dozens
that a shuffled row takes.

A shard's content and order depend only on the documents. A retried task therefore sends the same
requests, and responses can safely refer to positions within the shard.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    explode,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from basketline.llm.frames import document_id, sanitized_text
from basketline.llm.words import run_start_mask
from basketline.memory import trimmed

SHARD_BYTES = 6 << 20
# Maximum number of destinations per task. Beyond this, rows are shuffled in multiple hops, so that
# blocks stay large regardless of the number of shards.
FAN_OUT = 1_024
# Beyond this many shards, a task processes several of them sequentially.
MAX_TASKS = 100_000

_SHUFFLE_BLOCK_SCHEMA = pa.schema({"to": pa.int32(), "parcel": pa.binary()})


@dataclass(frozen=True)
class Shard:
    """One of `count` shards, holding deduplicated documents sorted by id (nulls last) and text."""

    number: int
    count: int
    ids: pa.Int64Array
    texts: pa.StringArray
    copies: np.ndarray


class ShardedCorpus:
    """A table's `doc_id` and `text` partitioned into shards, with as many key buckets as shards."""

    def __init__(
        self, docs: DataFrame, shard_bytes: int = SHARD_BYTES, min_buckets: int = 1
    ) -> None:
        rows = docs.select(
            document_id(), sanitized_text().alias("text"), lit(1).alias("copies")
        )
        total_bytes = rows.agg(F.sum(octet_length("text") + 16)).first()[0] or 0
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        # Use smaller shards for a small corpus to keep the available cores busy.
        min_shards = min(parallelism, math.ceil(32 * total_bytes / shard_bytes))
        num_shards = max(
            math.ceil(total_bytes / shard_bytes), min_shards, min_buckets, 1
        )
        self._post = exchange = _ShuffleExchange(num_shards, FAN_OUT)

        def pack_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from trimmed(
                    exchange.pack(_deduplicate_documents(pa.table(batch)))
                ).to_batches()

        rows = rows.withColumn("to", pmod(xxhash64("doc_id", "text"), lit(num_shards)))
        self._shards = exchange.deliver(
            rows.mapInArrow(pack_documents, from_arrow_schema(_SHUFFLE_BLOCK_SCHEMA))
        )

    def ask(
        self,
        request_fn: Callable[[Shard, pa.Table | None], pa.Table],
        response_fn: Callable[[pa.Table], pa.Table],
        prior_responses: DataFrame | None = None,
    ) -> DataFrame:
        """Return response blocks to pass to `finish`, or to another `ask` as `prior_responses`.

        `request_fn` takes a shard and its prior responses (or None) and returns rows whose `to` is
        a bucket. `response_fn` takes a bucket's requests, each tagged with its source `shard`, and
        returns rows whose `to` is a shard.
        """
        exchange = self._post

        def respond(blocks: pa.Table) -> pa.Table:
            return trimmed(exchange.pack(response_fn(_deserialize_rows(blocks))))

        return self._questions(request_fn, prior_responses).applyInArrow(
            respond, from_arrow_schema(_SHUFFLE_BLOCK_SCHEMA)
        )

    def look_up(
        self, keys_fn: Callable[[Shard], np.ndarray], table: DataFrame
    ) -> DataFrame:
        """Return blocks for `finish` with the rows of `table` each shard requests by 64-bit `key`.

        Each task loads one bucket of the table, so `min_buckets` must suit the table's size.
        """
        exchange = self._post

        def build_requests(shard: Shard, _: None) -> pa.Table:
            keys = keys_fn(shard)
            return pa.table({"to": (keys % shard.count).astype(np.int32), "key": keys})

        def respond(blocks: pa.Table, entries: pa.Table) -> pa.Table:
            if not len(blocks) or not len(entries):
                return _SHUFFLE_BLOCK_SCHEMA.empty_table()
            requests = _deserialize_rows(blocks)
            indices = pc.index_in(requests["key"], entries["key"])
            responses = (
                entries.drop_columns("to")
                .take(indices)
                .append_column("to", requests["shard"])
            )
            return exchange.pack(responses.filter(indices.is_valid()))

        entries = exchange.gather(
            table.withColumn("to", pmod("key", lit(exchange.places)).cast("int"))
        )
        cogrouped = self._questions(build_requests, None).cogroup(entries.groupBy("to"))
        return cogrouped.applyInArrow(respond, from_arrow_schema(_SHUFFLE_BLOCK_SCHEMA))

    def finish(
        self,
        result_fn: Callable[[Shard, pa.Table | None], tuple],
        responses: DataFrame,
        fields: pa.Schema,
    ) -> DataFrame:
        """Return `doc_id` and `fields` per input row; `result_fn` returns one array per field."""
        schema = pa.schema([("doc_id", pa.int64()), *fields, ("copies", pa.int32())])

        def build_results(shard: Shard, shard_responses: pa.Table | None) -> pa.Table:
            columns = [shard.ids, *result_fn(shard, shard_responses), shard.copies]
            return pa.table(columns, names=schema.names).cast(schema)

        results = self._per_shard(build_results, responses, schema)
        exploded_copies = explode(array_repeat(lit(True), "copies"))
        return results.withColumn("copies", exploded_copies).drop("copies")

    def _questions(
        self, request_fn: Callable, prior_responses: DataFrame | None
    ) -> GroupedData:
        """Return the request blocks of all shards, grouped by bucket."""
        exchange = self._post

        def pack_requests(shard: Shard, shard_responses: pa.Table | None) -> pa.Table:
            requests = request_fn(shard, shard_responses)
            source_shard = pa.array(np.full(len(requests), shard.number, np.int32))
            return exchange.pack(requests.append_column("shard", source_shard))

        return exchange.deliver(
            self._per_shard(pack_requests, prior_responses, _SHUFFLE_BLOCK_SCHEMA)
        ).groupBy("to")

    def _per_shard(
        self, shard_fn: Callable, responses: DataFrame | None, schema: pa.Schema
    ) -> DataFrame:
        num_shards = self._post.places
        shards = self._shards.groupBy("to")

        def process_shard(doc_blocks: pa.Table) -> pa.Table:
            return trimmed(shard_fn(_load_shard(doc_blocks, num_shards), None))

        def process_with_responses(
            doc_blocks: pa.Table, response_blocks: pa.Table
        ) -> pa.Table:
            shard_responses = (
                _deserialize_rows(response_blocks) if len(response_blocks) else None
            )
            return trimmed(
                shard_fn(_load_shard(doc_blocks, num_shards), shard_responses)
            )

        if responses is None:
            return shards.applyInArrow(process_shard, from_arrow_schema(schema))
        cogrouped = shards.cogroup(self._post.deliver(responses).groupBy("to"))
        return cogrouped.applyInArrow(process_with_responses, from_arrow_schema(schema))


def to_bucketed_keys(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each 64-bit hash's upper half to an order-preserving bucket id, keeping the low 32 bits.

    Bucket size is independent of corpus size, and so is the probability of a key collision.
    """
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32 << 32) | (
        hashes & np.uint64(0xFFFFFFFF)
    )


def split_keys(keys: np.ndarray) -> dict[str, np.ndarray]:
    """Split bucketed keys into the columns `to` (bucket id) and `key` (low 32 bits)."""
    return {"to": (keys >> 32).astype(np.int32), "key": keys.astype(np.uint32)}


def combine_keys(rows: pa.Table) -> np.ndarray:
    """Rebuild bucketed keys from `to` and `key`; the inverse of `split_keys`."""
    return rows["to"].to_numpy().astype(np.uint64) << 32 | rows["key"].to_numpy()


@dataclass(frozen=True)
class _ShuffleExchange:
    """Shuffles rows to the destination in their `to` column, in the range [0, `places`)."""

    places: int
    fan_out: int

    def strides(self) -> list[int]:
        """Return the number of destinations that share a block at each hop.

        Every hop uses the same fan-out to minimise the block count: 40 x 40 for 1,600 destinations.
        """
        num_hops = 1
        while self.fan_out**num_hops < self.places:
            num_hops += 1
        hop_fan_out = next(
            n for n in range(1, self.fan_out + 1) if n**num_hops >= self.places
        )
        return [hop_fan_out**hop for hop in reversed(range(num_hops))]

    def pack(self, rows: pa.Table, leg: int = 0) -> pa.Table:
        destinations = rows["to"].to_numpy() // self.strides()[leg]
        order = np.argsort(destinations, kind="stable")
        block_starts = np.flatnonzero(run_start_mask(destinations[order]))
        blocks = [
            _serialize_rows(rows.take(indices))
            for indices in np.split(order, block_starts)[1:]
        ]
        return pa.table(
            [destinations[order[block_starts]].tolist(), blocks],
            schema=_SHUFFLE_BLOCK_SCHEMA,
        )

    def deliver(self, blocks: DataFrame) -> DataFrame:
        num_partitions = min(self.places, MAX_TASKS)
        for hop, stride in enumerate(self.strides()[:-1], start=1):
            salted = blocks.withColumn("relay", spark_partition_id() % stride)
            salted = salted.repartition(num_partitions, "to", "relay").groupBy(
                "to", "relay"
            )
            blocks = salted.applyInArrow(
                self._forwarder(hop), from_arrow_schema(_SHUFFLE_BLOCK_SCHEMA)
            )
        return self.gather(blocks)

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition by destination id. Hash partitioning would spread destinations unevenly."""
        return rows.repartitionById(min(self.places, MAX_TASKS), "to")

    def _forwarder(self, leg: int) -> Callable:
        def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from trimmed(
                    self.pack(_deserialize_rows(batch), leg)
                ).to_batches()

        return repack


def _serialize_rows(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()


def _deserialize_rows(blocks: pa.Table | pa.RecordBatch) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    readers = (
        pa.ipc.open_stream(block.as_buffer(), options=options)
        for block in blocks["parcel"]
    )
    return pa.concat_tables(reader.read_all() for reader in readers).combine_chunks()


def _deduplicate_documents(rows: pa.Table) -> pa.Table:
    """Sort and deduplicate documents by id and text, summing their `copies`."""
    sort_keys = [("doc_id", "ascending"), ("text", "ascending")]
    order = pc.sort_indices(rows, sort_keys).to_numpy()
    ids = rows["doc_id"].take(order)
    is_first = run_start_mask(ids.fill_null(0).to_numpy(), ids.is_null().to_numpy())
    id_ties = np.flatnonzero(~is_first)
    texts = rows["text"]
    is_first[id_ties] = pc.not_equal(
        texts.take(order[id_ties]), texts.take(order[id_ties - 1])
    ).to_numpy()
    copies = np.add.reduceat(rows["copies"].to_numpy()[order], np.flatnonzero(is_first))
    return (
        rows.drop_columns("copies")
        .take(order[is_first])
        .append_column("copies", pa.array(copies))
    )


def _load_shard(blocks: pa.Table, count: int) -> Shard:
    rows = _deduplicate_documents(_deserialize_rows(blocks))
    ids = rows["doc_id"].combine_chunks()
    texts = rows["text"].combine_chunks()
    return Shard(blocks["to"][0].as_py(), count, ids, texts, rows["copies"].to_numpy())
