"""Build word shingle sets for a similarity join, using prefix filtering to generate candidates.

Document frequencies are computed over the whole corpus. A set with too few shared shingles cannot
reach the threshold and is pruned. With shingles sorted by ascending frequency, two sets that do
reach it must have a shingle in common in their prefixes (the prefix filter). For each prefix
shingle, a set is assigned to the canopy of the first document that contains it. Similar sets thus
always share a canopy, while common boilerplate sorts last and generates no candidates.
"""

import hashlib
import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from basketline.llm.shards import (
    Shard,
    ShardedCorpus,
    to_bucketed_keys,
    split_keys,
    combine_keys,
)
from basketline.llm.words import (
    lengths_to_offsets,
    run_start_mask,
    split_words,
    hash_windows,
)

RESULT_SCHEMA = pa.schema(
    {
        "text_md5": pa.string(),
        "n_shingles": pa.int64(),
        "set_key": pa.string(),
        "shared": pa.list_(pa.int64()),
        "canopies": pa.list_(pa.int64()),
    }
)


def build_shingle_sets(
    corpus: ShardedCorpus, width: int, threshold: Fraction
) -> DataFrame:
    """Return each row's `doc_id`, `text_md5` and `n_shingles`, plus set columns for join candidates.

    Candidates have a `set_key` that is identical for equal sets, the 64-bit hashes of their `shared`
    shingles, and their `canopies`. These three columns are null in all other rows.
    """
    doc_freqs = corpus.ask(
        partial(_emit_shingle_counts, width), _count_document_frequencies
    )
    return corpus.finish(
        partial(_build_set_columns, width, threshold), doc_freqs, RESULT_SCHEMA
    )


def _hash_shingles(
    shard: Shard, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shard's distinct shingle hashes and its sorted (document, shingle) index pairs."""
    words = split_words(pc.ascii_lower(shard.texts))
    doc_indices = words.owners().astype(np.int64)
    # Zero-pad between documents so that a short document yields one shingle of all its words.
    padded_indices = np.arange(len(doc_indices)) + doc_indices * (width - 1)
    padded = np.zeros(len(doc_indices) + len(shard.texts) * (width - 1), np.uint64)
    padded[padded_indices] = words.vocabulary_hashes()[0][words.ids]
    is_start = (words.remaining() >= width) | (words.positions() == 0)
    hashes, shingle_ids = np.unique(
        hash_windows(padded, width)[padded_indices[is_start]], return_inverse=True
    )
    pairs = np.sort(doc_indices[is_start] << 32 | shingle_ids)
    pairs = pairs[run_start_mask(pairs)]
    return hashes, (pairs >> 32).astype(np.int32), pairs & 0xFFFFFFFF


def _emit_shingle_counts(width: int, shard: Shard, _: None) -> pa.Table:
    hashes, doc_indices, ids = _hash_shingles(shard, width)
    first_doc = np.full(len(hashes), len(shard.texts), np.int32)
    np.minimum.at(first_doc, ids, doc_indices)
    doc_freqs = np.bincount(ids).astype(np.int32)
    keys = split_keys(to_bucketed_keys(hashes, shard.count))
    # Order by document so that the document indices compress well in each shuffle payload.
    return pa.table({**keys, "holders": doc_freqs, "first": first_doc}).take(
        ids[first_doc[ids] == doc_indices]
    )


def _count_document_frequencies(shard_counts: pa.Table) -> pa.Table:
    """Return the document frequency (`holders`) and `first` document of each shard's shared shingles.

    Shingles with colliding keys are counted together, which can only add candidates.
    """
    keys = combine_keys(shard_counts)
    unique_keys, ids = np.unique(keys, return_inverse=True)
    doc_freqs = np.bincount(ids, shard_counts["holders"].to_numpy()).astype(np.int64)[
        ids
    ]
    first_doc = np.full(len(unique_keys), np.iinfo(np.int64).max)
    shard_ids = shard_counts["shard"].to_numpy()
    np.minimum.at(
        first_doc,
        ids,
        shard_ids.astype(np.int64) << 32 | shard_counts["first"].to_numpy(),
    )
    global_counts = pa.table(
        {"to": shard_ids, "key": keys, "holders": doc_freqs, "first": first_doc[ids]}
    )
    return global_counts.filter(doc_freqs > 1)


def _build_set_columns(
    width: int, threshold: Fraction, shard: Shard, global_counts: pa.Table | None
) -> tuple:
    hashes, doc_indices, shingle_ids = _hash_shingles(shard, width)
    doc_freqs, first_doc = np.ones(len(hashes), np.int64), np.zeros(
        len(hashes), np.int64
    )
    if global_counts is not None:
        rows = pc.index_in(to_bucketed_keys(hashes, shard.count), global_counts["key"])
        doc_freqs = global_counts["holders"].take(rows).fill_null(1).to_numpy()
        first_doc = global_counts["first"].take(rows).fill_null(0).to_numpy()

    def build_candidate(doc_shingles: np.ndarray) -> tuple:
        shared = doc_shingles[doc_freqs[doc_shingles] > 1]
        slack = len(shared) - math.ceil(threshold * len(doc_shingles))
        if slack < 0 or not len(doc_shingles):
            return None, None, None
        prefix = shared[np.argsort(doc_freqs[shared], kind="stable")[: slack + 1]]
        set_key = xxhash.xxh3_128_hexdigest(hashes[doc_shingles].tobytes())
        return set_key, hashes[shared].view(np.int64), np.unique(first_doc[prefix])

    sizes = np.bincount(doc_indices, minlength=len(shard.texts))
    set_keys, shared, canopies = zip(
        *map(build_candidate, np.split(shingle_ids, lengths_to_offsets(sizes)[1:-1]))
    )
    digests = [hashlib.md5(text.as_buffer()).hexdigest() for text in shard.texts]
    list_columns = (
        pa.array(column, pa.list_(pa.int64())) for column in (shared, canopies)
    )
    return digests, sizes, pa.array(set_keys, pa.string()), *list_columns
