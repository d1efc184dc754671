"""Byte-level BPE tokenizer that encodes each distinct word in the corpus once.

Texts are split into pre-tokens ("words") with their positions. The words are hash-partitioned, so
each is encoded by a single task for the whole corpus. The token ids are joined back to the
document shards that use them and reassembled by position. Positions stay local to their shard:
only distinct words and their ids are shuffled. Decoding looks up ids in the vocabulary, which has
a fixed size and is sent to every task.
"""

import base64
import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from basketline.llm.pretokens import SPLIT_PATTERN, split_pretokens
from basketline.llm.shards import SHARD_BYTES, Shard, ShardedCorpus
from basketline.llm.words import lengths_to_offsets, run_start_mask, iter_text_slices
from basketline.memory import trimmed

RANK_FILE = "byte_bpe_50k.tiktoken"
RESULT_SCHEMA = pa.schema({"token_ids": pa.list_(pa.int32())})

# Vectorized merging takes one pass per merge, so longer words use a heap instead.
_SHORT_WORD_BYTES = 128
_NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class BytePairCodec:
    """BPE encoder and decoder. `tokens[id]` holds a token's bytes, and lower ids merge first."""

    tokens: pa.BinaryArray
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "BytePairCodec":
        """Load a file of base64 tokens and ranks, by default `RANK_FILE` in `$TOKENIZER_DIR`."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb"
        ) as rank_file:
            entries = map(bytes.split, rank_file)
            tokens_by_rank = {
                int(rank): base64.b64decode(token) for token, rank in entries
            }
        if not {bytes([byte]) for byte in range(256)} <= set(tokens_by_rank.values()):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        return cls(
            pa.array(
                map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
            ),
            pattern,
        )

    def encode(self, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
        """Return `doc_id` and `token_ids` for each row, without special tokens.

        Null or empty text produces no token ids. Rows with a null or duplicate `doc_id` are
        encoded normally, one output row each. Other columns are ignored, and empty input returns
        an empty result.
        """
        corpus = ShardedCorpus(docs, shard_bytes)
        encoded = corpus.ask(
            self._distinct_words, partial(_encode_words, Merges.of(self.tokens))
        )
        return corpus.finish(self._reassemble, encoded, RESULT_SCHEMA)

    def decode(self, token_ids: Column | str) -> Column:
        """Decode an array of token ids to bytes. Return null for a null array or an unknown id."""

        @arrow_udf("binary")
        def join_tokens(rows: pa.Array) -> pa.Array:
            return trimmed(self._spell(rows))

        return join_tokens(token_ids)

    def _spell(self, rows: pa.ListArray) -> pa.BinaryArray:
        offsets = lengths_to_offsets(
            pc.list_value_length(rows).fill_null(0).to_numpy()
        ).astype(np.int32)
        ids = rows.flatten().fill_null(-1).to_numpy()
        token_bytes = self.tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
        )
        tokens_by_row = pa.ListArray.from_arrays(
            offsets, token_bytes, mask=rows.is_null()
        )
        return pc.binary_join(tokens_by_row, b"")

    def _distinct_words(self, shard: Shard, _: None) -> pa.Table:
        words = split_pretokens(shard.texts, self.pattern).vocabulary
        return _bucket_words(words, shard.count).select(["to", "word"])

    def _reassemble(self, shard: Shard, encoded: pa.Table | None) -> Sequence[pa.Array]:
        if encoded is None:
            return [pa.array([[]] * len(shard.texts), pa.list_(pa.int32()))]
        words = split_pretokens(shard.texts, self.pattern)
        encoded = encoded.sort_by("bucket")
        word_offsets = np.append(
            np.flatnonzero(encoded["begins_word"]), len(encoded)
        ).astype(np.int32)
        ids_by_word = pa.ListArray.from_arrays(
            word_offsets, encoded["id"].combine_chunks()
        )
        request_indices = np.argsort(
            _bucket_words(words.vocabulary, shard.count)["number"].to_numpy()
        )
        ids_by_position = ids_by_word.take(request_indices[words.ids])
        text_offsets = ids_by_position.offsets.take(words.bounds)
        return [pa.ListArray.from_arrays(text_offsets, ids_by_position.values)]


@dataclass(frozen=True)
class Merges:
    """BPE merge table mapping id `pairs`, packed as `left << 32 | right`, to their `merged` ids."""

    tokens: pa.BinaryArray
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray

    @classmethod
    def of(cls, tokens: pa.BinaryArray) -> "Merges":
        ranks = _build_rank_lookup(tokens)
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        pairs = np.fromiter(merges, np.int64)
        merged_ids = np.fromiter(merges.values(), np.int32)
        return cls(tokens, byte_ids, pairs, merged_ids)

    def encode(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids for each word, matching the output of `merge_pairs`."""
        # Search in reverse so a duplicate token gets the same id as in `_build_rank_lookup`.
        reverse_idx = pc.index_in(words, self.tokens[::-1]).fill_null(-1).to_numpy()
        lengths = pc.binary_length(words).to_numpy()
        is_unknown = reverse_idx < 0
        is_short = (lengths > 0) & (lengths <= _SHORT_WORD_BYTES)
        known_idx, short_idx, fallback_idx = map(
            np.flatnonzero, (~is_unknown, is_unknown & is_short, is_unknown & ~is_short)
        )

        chunks = [
            _to_list_array(
                len(self.tokens) - 1 - reverse_idx[known_idx], np.ones_like(known_idx)
            )
        ]
        pair_index = pd.Index(self.pairs)
        chunks += [
            self._merge(batch, pair_index)
            for batch in iter_text_slices(words.take(short_idx), 1 << 16)
        ]
        if len(fallback_idx):
            encode_word = partial(merge_pairs, ranks=_build_rank_lookup(self.tokens))
            chunks.append(
                pa.array(
                    map(encode_word, words.take(fallback_idx).to_pylist()),
                    pa.list_(pa.int32()),
                )
            )
        return pa.concat_arrays(chunks).take(
            np.argsort(np.concatenate([known_idx, short_idx, fallback_idx]))
        )

    def _merge(self, words: pa.BinaryArray, pair_index: pd.Index) -> pa.ListArray:
        """Merge each word's lowest-rank pair in vectorized passes until no merges remain."""
        merged_ids = np.append(self.merged, _NO_MERGE).astype(np.int64)
        ids = self.byte_ids[
            np.frombuffer(b"".join(words.to_numpy(zero_copy_only=False)), np.uint8)
        ]
        lengths = pc.binary_length(words).to_numpy().copy()
        # ranks[i] is the rank of the token pair (i, i + 1). Only stale entries are recomputed.
        ranks = np.empty_like(ids)
        stale_idx = np.arange(len(ids))
        while len(stale_idx):
            offsets = lengths_to_offsets(lengths)
            next_ids = ids.take(stale_idx + 1, mode="clip")
            ranks[stale_idx] = merged_ids[
                pair_index.get_indexer(ids[stale_idx] << 32 | next_ids)
            ]
            ranks[offsets[1:] - 1] = _NO_MERGE
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), offsets[:-1]
            )
            has_merge = best_pairs >> 32 != _NO_MERGE
            left_idx = best_pairs[has_merge] & 0xFFFFFFFF
            ids[left_idx] = ranks[left_idx]
            ids = np.delete(ids, left_idx + 1)
            ranks = np.delete(ranks, left_idx + 1)
            lengths -= has_merge
            left_idx -= np.arange(len(left_idx))
            stale_idx = np.concatenate([left_idx - 1, left_idx])
        return _to_list_array(ids, lengths)


def merge_pairs(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a word by repeatedly merging its lowest-rank pair, leftmost first on ties.

    A word already in the vocabulary maps directly to its id. Candidate pairs are kept in a heap,
    so runtime stays roughly linear in word length, even for a megabyte-long word.
    """
    if word in ranks:
        return [ranks[word]]
    length, get_rank = len(word), ranks.get
    # ends[i] is the end of the token starting at byte i, or 0 once merged into the previous token.
    ends = list(range(1, length + 1))
    prev_starts = list(range(-1, length))
    heap = [
        (rank, start, start + 2)
        for start in range(length - 1)
        if (rank := get_rank(word[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if not start < middle < end or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heappush(heap, (rank, prev_starts[start], end))
        if end < length and (rank := get_rank(word[start : ends[end]])) is not None:
            heappush(heap, (rank, start, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def _build_rank_lookup(tokens: pa.BinaryArray) -> dict[bytes, int]:
    return {
        token: rank
        for rank, token in enumerate(tokens.to_pylist())
        if token is not None
    }


def _to_list_array(ids: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), ids.astype(np.int32)
    )


def _encode_words(merges: Merges, requests: pa.Table) -> pa.Table:
    """Encode one bucket of words, returning the token ids to each shard in request order."""
    words = requests["word"].combine_chunks().dictionary_encode()
    ids = merges.encode(words.dictionary).take(words.indices)
    request_indices = pc.list_parent_indices(ids).to_numpy()
    routing = requests.select(["shard", "to"]).take(request_indices)
    columns = [*routing.columns, ids.flatten(), run_start_mask(request_indices)]
    return pa.table(columns, names=["to", "bucket", "id", "begins_word"])


def _bucket_words(words: pa.StringArray, num_buckets: int) -> pa.Table:
    """Return each `word` with its hash bucket `to` and index `number`, sorted by bucket and bytes."""
    word_bytes = words.cast(pa.binary())
    hashes = map(xxhash.xxh3_64_intdigest, word_bytes.to_numpy(zero_copy_only=False))
    bucket_ids = (np.fromiter(hashes, np.uint64) % np.uint64(num_buckets)).astype(
        np.int32
    )
    rows = pa.table(
        {"to": bucket_ids, "word": word_bytes, "number": np.arange(len(words))}
    )
    return rows.sort_by([("to", "ascending"), ("word", "ascending")])
