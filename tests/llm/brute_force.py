"""Brute-force reference implementations of the operators over (doc_id, text) pairs."""

import hashlib
import re
from collections import defaultdict
from itertools import combinations

import tiktoken

from basketline.llm.bpe import BytePairCodec

Documents = list[tuple[int | None, str | None]]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _id_sort_key(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0


def duplicate_groups(documents: Documents) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in documents:
        groups["".join(split_words(text))].append(
            (-len(text or ""), _id_sort_key(doc_id), doc_id)
        )
    return [
        (doc_id, min(members)[-1], len(members), rank == 0, sha256(text))
        for text, members in groups.items()
        for rank, (*_, doc_id) in enumerate(sorted(members))
    ]


def remove_repeated_windows(
    documents: Documents, window_size: int
) -> list[tuple[int | None, int, list[str]]]:
    """Return each document's id, word count and the words left after removing repeated windows."""

    def iter_windows(doc_id, text):
        words = split_words(text)
        for start in range(len(words) - window_size + 1):
            yield " ".join(words[start : start + window_size]), (
                _id_sort_key(doc_id),
                start,
            )

    first_occurrence = {}
    for document in documents:
        for ngram, position in iter_windows(*document):
            first_occurrence[ngram] = min(
                position, first_occurrence.get(ngram, position)
            )
    result = []
    for doc_id, text in documents:
        removed_indices = set()
        for ngram, position in iter_windows(doc_id, text):
            if first_occurrence[ngram] < position:
                removed_indices.update(range(position[1], position[1] + window_size))
        words = split_words(text)
        result.append(
            (
                doc_id,
                len(words),
                [w for i, w in enumerate(words) if i not in removed_indices],
            )
        )
    return result


def build_shingles(text: str | None, shingle_size: int = 5) -> frozenset:
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
    return frozenset(b" ".join(words[start : start + shingle_size]) for start in starts)


def links(
    documents: Documents, threshold_pct: int = 75, shingle_size: int = 5
) -> list[tuple[int, int]]:
    """Return the pairs of row indices whose Jaccard similarity meets the threshold."""
    shingle_sets = [build_shingles(text, shingle_size) for _, text in documents]

    def is_similar(left, right):
        if 100 * min(len(left), len(right)) < threshold_pct * max(
            len(left), len(right), 1
        ):
            return False
        overlap = len(left & right)
        return 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)

    return [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]


def find_near_duplicate_groups(
    documents: Documents, threshold_pct: int = 75, shingle_size: int = 5
) -> list[tuple]:
    groups = [{i} for i in range(len(documents))]
    for a, b in links(documents, threshold_pct, shingle_size):
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            for i in merged:
                groups[i] = merged
    return [
        (
            doc_id,
            len(build_shingles(text, shingle_size)),
            min((documents[j][0] for j in group), key=_id_sort_key),
        )
        for (doc_id, text), group in zip(documents, groups)
    ]


def build_tiktoken_encoder(codec: BytePairCodec) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(codec.tokens.to_pylist())}
    return tiktoken.Encoding(
        "own", pat_str=codec.pattern, mergeable_ranks=ranks, special_tokens={}
    )
