"""PII detection and redaction with a conditional random field (CRF) over word shapes.

Each line is a sequence of words. A word's features come from its shape (`Aaaa`, `999-9999`),
whether it is a cue word such as a title, and which rule it matches. The CRF detects what regexes
cannot: names, national phone numbers, and spelled-out or accented email addresses. Matches from
the rules in `pii_rules.py` are always included.
"""

import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from basketline.llm.crf import SequenceBatch, Crf, train_crf
from basketline.llm.frames import (
    WORD_PATTERN,
    bounded_sample,
    map_texts,
    sanitized_text,
    with_struct_fields,
)
from basketline.llm.pii_rules import (
    KINDS,
    RULE_KINDS,
    Span,
    in_reading_order,
    rule_spans,
)
from basketline.llm.words import (
    lengths_to_offsets,
    classify_code_points,
    to_code_points,
    run_start_mask,
    split_words,
)

SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
RESULT_SCHEMA = pa.schema({"rule_spans": SPANS_TYPE, "spans": SPANS_TYPE})

# Words that precede PII or appear inside it, in English, French, German and Spanish.
CUE_WORDS = {
    "title": (
        "mr",
        "mrs",
        "ms",
        "miss",
        "dr",
        "prof",
        "mme",
        "mlle",
        "herr",
        "frau",
        "sr",
        "sra",
    ),
    "name": ("name", "author", "signed", "nom", "nombre"),
    "phone": (
        "phone",
        "tel",
        "call",
        "fax",
        "mobile",
        "téléphone",
        "telefon",
        "teléfono",
    ),
    "card": ("card", "visa", "mastercard", "carte", "karte", "tarjeta"),
    "at": ("at",),
    "dot": ("dot",),
}
_PUNCTUATION = "!\"#$%&'()*,-./:;<=>?[\\]^_`{|}~"
_WORD_CORE_PATTERN = re.compile(r"(?:\+|\((?=\d))?[^\W_](?:.*[^\W_])?", re.DOTALL)


@dataclass(frozen=True)
class PiiTagger:
    """BIO tagger: label 0 is outside any span, 2k + 1 begins `KINDS[k]`, 2k + 2 continues it."""

    field: Crf

    def find(self, docs: DataFrame) -> DataFrame:
        """Add or replace the columns `rule_spans` (rules only) and `spans` (rules and CRF).

        Both list `kind`, `start` and `end` in code points, sorted by start and then kind. CRF spans
        fully covered by rule spans are dropped. Only `text` is read, and null or empty text has no
        spans. Duplicate rows are preserved.
        """

        def detect_batch(texts: pa.StringArray) -> list[pa.Array]:
            return [pa.array(spans, SPANS_TYPE) for spans in self._spans(texts)]

        return with_struct_fields(
            docs, map_texts(detect_batch, RESULT_SCHEMA), RESULT_SCHEMA
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each span in `text` with a placeholder such as `[EMAIL]`, merging overlaps.

        Null text stays null, and all other columns are unchanged.
        """

        def redact_batch(texts: pa.StringArray) -> list[list[str]]:
            return [list(map(_mask_spans, texts.to_pylist(), self._spans(texts)[1]))]

        masked = map_texts(redact_batch, pa.schema({"text": pa.string()}))["text"]
        return docs.withColumn("text", when(col("text").isNotNull(), masked))

    def _spans(
        self, texts: pa.StringArray
    ) -> tuple[list[list[Span]], list[list[Span]]]:
        lines = _Lines.of(texts)
        rule_matches = {
            line: rule_spans(lines.texts[line].as_py())
            for line in np.flatnonzero(pc.match_substring_regex(lines.texts, "[0-9@]"))
        }
        all_matches = defaultdict(
            list, {line: list(spans) for line, spans in rule_matches.items()}
        )
        for line, spans in self._tagged(lines.texts).items():
            covered = {
                pos
                for span in rule_matches.get(line, ())
                for pos in range(span.start, span.end)
            }
            all_matches[line] += [
                s for s in spans if not covered.issuperset(range(s.start, s.end))
            ]
        return lines.by_text(rule_matches), lines.by_text(all_matches)

    def _tagged(self, lines: pa.StringArray) -> dict[int, list[Span]]:
        """Return the CRF's spans keyed by line index, with surrounding punctuation trimmed."""
        sequences = build_word_sequences(lines)
        labels = self.field.decode(sequences)
        offsets = lengths_to_offsets(sequences.lengths)
        spans_by_line = defaultdict(list)
        for line in np.unique(
            np.searchsorted(offsets, np.flatnonzero(labels), "right") - 1
        ):
            text = lines[line].as_py()
            line_labels = labels[offsets[line] : offsets[line + 1]]
            words = list(re.finditer(WORD_PATTERN, text))
            kind_ids = (line_labels - 1) // 2
            run_starts = np.flatnonzero(
                run_start_mask(kind_ids) | (line_labels % 2 == 1)
            ).tolist()
            for start, end in zip(run_starts, [*run_starts[1:], len(line_labels)]):
                char_range = words[start].start(), words[end - 1].end()
                if line_labels[start] and (
                    match := _WORD_CORE_PATTERN.search(text, *char_range)
                ):
                    spans_by_line[line].append(
                        Span(KINDS[kind_ids[start]], *match.span())
                    )
        return spans_by_line


def train_tagger(examples: DataFrame, max_examples: int = 5_000) -> PiiTagger:
    """Train on up to `max_examples` distinct rows of short `text` with `spans` labelled by `KINDS`.

    Null texts and span lists are treated as empty. With no examples, the CRF predicts no spans.
    """
    sample = bounded_sample(
        examples.select(sanitized_text().alias("text"), "spans"), max_examples
    )
    labels = [
        _get_bio_label(word, row["spans"] or ())
        for row in sample.to_pylist()
        for word in re.finditer(WORD_PATTERN, row["text"])
    ]
    sequences = build_word_sequences(_Lines.of(sample["text"].combine_chunks()).texts)
    prev_label, next_label = np.indices((2 * len(KINDS) + 1,) * 2)
    is_inside = (next_label > 0) & (next_label % 2 == 0)
    allowed_transitions = (
        ~is_inside | (prev_label == next_label) | (prev_label == next_label - 1)
    )
    return PiiTagger(
        train_crf(sequences, np.array(labels, np.intp), allowed_transitions)
    )


def build_word_sequences(lines: pa.StringArray) -> SequenceBatch:
    """Build a word sequence per line, computing features once per distinct (shape, cue, rule)."""
    words = split_words(lines)
    vocab = words.vocabulary
    offsets = lengths_to_offsets(pc.utf8_length(vocab).to_numpy()).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(classify_code_points(to_code_points(vocab), _character_shape)),
    ]
    shapes = pa.Array.from_buffers(pa.string(), len(vocab), buffers).dictionary_encode()

    cue_by_word = {
        word: cue for cue, cue_words in CUE_WORDS.items() for word in cue_words
    }
    normalized = pc.utf8_lower(pc.ascii_trim(vocab, _PUNCTUATION))
    cue_ids = (
        pc.index_in(normalized, pa.array(list(cue_by_word)))
        .fill_null(len(cue_by_word))
        .to_numpy()
    )
    rule_ids = np.full(len(vocab), len(RULE_KINDS))
    is_candidate = pc.match_substring_regex(shapes.dictionary, "@|(9.*){4}").take(
        shapes.indices
    )
    for word_id in np.flatnonzero(is_candidate):
        for span in rule_spans(vocab[word_id].as_py())[:1]:
            rule_ids[word_id] = RULE_KINDS.index(span.kind)

    categories = (
        shapes.dictionary.to_pylist(),
        [*cue_by_word.values(), ""],
        [*RULE_KINDS, ""],
    )
    dims = [len(values) + 1 for values in categories]
    feature_keys = np.ravel_multi_index(
        (shapes.indices.to_numpy(), cue_ids, rule_ids), dims
    )
    unique_keys, feature_set_ids = np.unique(feature_keys, return_inverse=True)
    features = [
        _extract_features(
            *(values[index] for values, index in zip(categories, indices))
        )
        for indices in zip(*np.unravel_index(unique_keys, dims))
    ]
    return SequenceBatch(features, feature_set_ids[words.ids], words.lengths)


def _character_shape(character: str) -> int:
    if character.isalpha():
        return ord("A" if character.isupper() else "a")
    if character.isdigit():
        return ord("9")
    return ord(character if character.isascii() and character.isprintable() else "?")


def _extract_features(shape: str, cue: str, rule_kind: str) -> list[str]:
    stripped = shape.strip(_PUNCTUATION)
    short_shape = re.sub(r"(.)\1+", r"\1", stripped)
    digit_shape = re.sub(r"([^9])\1+", r"\1", stripped)
    leading_punct, trailing_punct = (
        char if char in _PUNCTUATION else "" for char in (shape[0], shape[-1])
    )
    non_letters = "".join(sorted(set(stripped) - set("Aa")))
    return [
        f"outline {short_shape}",
        f"numbers {digit_shape} {rule_kind}",
        f"marks {non_letters}",
        f"opens {leading_punct}",
        f"closes {trailing_punct}",
        f"check {rule_kind}",
        f"cue {cue} {leading_punct}",
        f"form {short_shape} {min(len(stripped), 2)} {trailing_punct}",
    ]


def _get_bio_label(word: re.Match, spans: list[dict]) -> int:
    for span in spans:
        if span["start"] < word.end() and word.start() < span["end"]:
            return 2 * KINDS.index(span["kind"]) + (
                1 if word.start() <= span["start"] else 2
            )
    return 0


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


@dataclass(frozen=True)
class _Lines:
    """Flattened lines of `count` texts, with each line's parent text index and start offset."""

    texts: pa.StringArray
    owners: np.ndarray
    starts: np.ndarray
    count: int

    @classmethod
    def of(cls, texts: pa.StringArray) -> "_Lines":
        line_lists = pc.split_pattern(texts, "\n")
        lines = line_lists.flatten()
        text_indices = pc.list_parent_indices(line_lists).to_numpy()
        line_starts = lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
        text_starts = line_starts[line_lists.offsets.to_numpy()]
        return cls(
            lines,
            text_indices,
            line_starts[:-1] - text_starts[text_indices],
            len(texts),
        )

    def by_text(self, spans_by_line: dict[int, list[Span]]) -> list[list[Span]]:
        spans = [[] for _ in range(self.count)]
        for line, line_spans in spans_by_line.items():
            offset = int(self.starts[line])
            spans[self.owners[line]] += [
                Span(kind, start + offset, end + offset)
                for kind, start, end in line_spans
            ]
        return list(map(in_reading_order, spans))
