"""Deduplicate substrings across a corpus using fixed-size block anchors.

Each document is split into non-overlapping blocks of half a window, so every window contains a full
block. The blocks are indexed and probed with the n-gram starting at every position. A block that
also matches at another position is an anchor, and every duplicate contains one.

Hits are then extended to the surrounding windows. Comparing an anchor's hits pairwise would not
scale to a passage found in a million documents, so equal windows are grouped by a 128-bit
fingerprint. All but the earliest are duplicates, and overlapping ones merge into maximal spans.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from basketline.llm.shards import (
    SHARD_BYTES,
    Shard,
    ShardedCorpus,
    to_bucketed_keys,
    split_keys,
    combine_keys,
)
from basketline.llm.words import run_start_mask, segment_sums, split_words, hash_windows
from basketline.sources.scratch import materialize

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
RESULT_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 20, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return each row's `doc_id`, deduplicated `text`, `n_words`, `n_removed` and removed `spans`.

    A word is removed if it is in a sequence of `window` words that also occurs earlier: under a
    smaller `doc_id`, or under the same one at an earlier position. Spans are zero-based, half-open
    word ranges. Whitespace after a removed word is dropped; all other characters are preserved.

    Null text is treated as empty, and texts shorter than a window are unchanged. Null ids count as
    one id that sorts last. Windows with the same id and start are tied, so duplicate rows get
    identical results. Other columns are ignored, and empty input returns an empty result.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    corpus = ShardedCorpus(docs, shard_bytes)
    anchors = materialize(corpus.ask(partial(_build_probes, window), _find_anchors))
    duplicates = corpus.ask(
        partial(_extend_hits, window), _find_duplicate_windows, anchors
    )
    return corpus.finish(
        partial(_remove_duplicate_windows, window), duplicates, RESULT_SCHEMA
    )


def _max_block_size(window: int) -> int:
    """Return the largest block size for which a window at any offset contains a full block."""
    return (window + 1) // 2


def _build_probes(window: int, shard: Shard, _: None) -> pa.Table:
    """Return the keys of the shard's distinct block-sized n-grams, with `is_block` and `recurs` flags."""
    block_size = _max_block_size(window)
    words = split_words(shard.texts)
    is_complete = words.remaining() >= block_size
    hashes = hash_windows(words.vocabulary_hashes()[0][words.ids], block_size)
    probes = to_bucketed_keys(hashes, shard.count)
    keys, counts = np.unique(probes[is_complete], return_counts=True)
    is_block = np.zeros(len(keys), bool)
    block_keys = np.sort(probes[is_complete & (words.positions() % block_size == 0)])
    is_block[np.searchsorted(keys, block_keys)] = True
    return pa.table({**split_keys(keys), "is_block": is_block, "recurs": counts > 1})


def _find_anchors(probes: pa.Table) -> pa.Table:
    """Return each shard's anchors: n-grams that match an indexed block and occur more than once."""
    keys = combine_keys(probes)
    _, ngram_ids = np.unique(keys, return_inverse=True)
    is_indexed = np.bincount(ngram_ids, probes["is_block"].to_numpy()) > 0
    is_repeated = np.bincount(ngram_ids, 1 + probes["recurs"].to_numpy()) > 1
    is_anchor = (is_indexed & is_repeated)[ngram_ids]
    return pa.table(
        {"to": probes["shard"].filter(is_anchor), "anchor": keys[is_anchor]}
    )


def _extend_hits(window: int, shard: Shard, anchors: pa.Table | None) -> pa.Table:
    """Fingerprint the windows whose first full block could be an anchor hit."""
    block_size = _max_block_size(window)
    words = split_words(shard.texts)
    high, low = (hashes[words.ids] for hashes in words.vocabulary_hashes())
    probes = to_bucketed_keys(hash_windows(high, block_size), shard.count)
    anchor_keys = anchors["anchor"] if anchors else pa.array([], pa.uint64())
    hits = np.flatnonzero(pc.is_in(probes, anchor_keys))
    is_candidate = _coverage_mask(
        np.maximum(hits - block_size + 1, 0), hits + 1, len(probes)
    )
    offsets = np.flatnonzero(is_candidate & (words.remaining() >= window))

    doc_ids = shard.ids.fill_null(np.iinfo(np.int64).max).to_numpy()
    windows = {
        "high": hash_windows(high, window)[offsets],
        "low": hash_windows(low, window)[offsets],
        "doc_id": doc_ids[words.owners()[offsets]],
        "start": words.positions()[offsets],
    }
    # Duplicates within a shard are resolved locally and routed to the shard's own bucket, so a
    # fingerprint's bucket receives it once per shard, however often it occurs.
    is_local_duplicate = _has_earlier_occurrence(**windows)
    buckets = np.where(
        is_local_duplicate, shard.number, windows["high"] % shard.count
    ).astype(np.int32)
    masked_windows = {
        name: column * ~is_local_duplicate for name, column in windows.items()
    }
    routing_columns = {
        "to": buckets,
        "place": offsets.astype(np.int32),
        "settled": is_local_duplicate,
    }
    return pa.table(routing_columns | masked_windows)


def _find_duplicate_windows(windows: pa.Table) -> pa.Table:
    """Return the start offsets of each shard's duplicate windows."""
    is_duplicate = _has_earlier_occurrence(
        *(windows[n].to_numpy() for n in ("high", "low", "doc_id", "start"))
    )
    duplicates = windows.select(["shard", "place"]).filter(
        is_duplicate | windows["settled"].to_numpy()
    )
    return duplicates.rename_columns(["to", "place"])


def _has_earlier_occurrence(
    high: np.ndarray, low: np.ndarray, doc_id: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Return a mask of the windows whose fingerprint also occurs strictly earlier."""
    order = np.lexsort((start, doc_id, low, high))
    is_group_start = run_start_mask(high[order], low[order])
    earliest = np.empty_like(order)
    earliest[order] = order[is_group_start][np.cumsum(is_group_start) - 1]
    return (doc_id != doc_id[earliest]) | (start != start[earliest])


def _remove_duplicate_windows(
    window: int, shard: Shard, duplicates: pa.Table | None
) -> tuple:
    words = split_words(shard.texts)
    offsets = duplicates["place"].to_numpy() if duplicates else np.zeros(0, np.int32)
    is_removed = _coverage_mask(offsets, offsets + window, len(words.ids))
    removed_counts = segment_sums(is_removed, words.bounds)
    texts = shard.texts.cast(pa.binary()).to_pylist()
    spans = [[] for _ in texts]
    for row in np.flatnonzero(removed_counts):
        doc_mask = is_removed[words.bounds[row] : words.bounds[row + 1]]
        boundaries = np.flatnonzero(np.diff(doc_mask, prepend=False, append=False))
        spans[row] = list(zip(boundaries[::2].tolist(), boundaries[1::2].tolist()))
        texts[row] = _remove_spans(texts[row], boundaries)
    return (
        pa.array(texts, pa.string()),
        words.lengths,
        removed_counts,
        pa.array(spans, pa.list_(_SPAN_TYPE)),
    )


def _remove_spans(text: bytes, boundaries: np.ndarray) -> bytes:
    """Remove the word spans given by alternating start and exclusive end indices in `boundaries`."""
    text_bytes = np.frombuffer(b" " + text, np.uint8)
    is_space = (text_bytes == 0x20) | ((text_bytes >= 0x09) & (text_bytes <= 0x0D))
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    byte_offsets = [0, *word_starts[boundaries], len(text)]
    return b"".join(
        text[start:end] for start, end in zip(byte_offsets[::2], byte_offsets[1::2])
    )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions covered by at least one half-open range."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0
