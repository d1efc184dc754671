"""Synthetic training data to bootstrap the PII tagger on an unlabelled corpus.

Lines sampled from the corpus provide ordinary background text. Synthetic PII in many formats is
inserted into them, along with hard negatives that only resemble PII. Hand-labelled rows can
supplement or replace the result.
"""

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, length, split

from basketline.llm.frames import bounded_sample, sanitized_text
from basketline.llm.pii import CUE_WORDS, SPANS_TYPE
from basketline.llm.pii_rules import Span, luhn_remainder, rule_spans

# Placeholders: `#` is a digit, `%` a number up to 255, `&` a hexadecimal group, `w` a word, `W` a
# capitalised word, `I` an initial, `?` any punctuation character, and `!` the Luhn check digit.
_PII_TEMPLATES = {
    "email": (
        "w@w.w",
        "w.w@w.w",
        "W.W@w.w",
        "w##@w.w.w",
        "w_w@w-w.w",
        "w.##@w#.w.w",
        "w [at] w [dot] w",
        "w.w (at) w (dot) w",
        "w [at] w.w",
    ),
    "ip": ("%.%.%.%", "&:&:&:&:&:&:&:&", "&:&::&:&"),
    "card": (
        "###############!",
        "#### #### #### ###!",
        "####-####-####-###!",
        "#### ###### ####!",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
    ),
    "name": ("W", "W W", "W W", "W I. W", "W W-W"),
}
_HARD_NEGATIVE_TEMPLATES = (
    "################",
    "################ w ################",
    "########",
    "####",
    "#### w ####",
    "## ##### #### ######",
    "####-####",
    "####-##-##",
    "##.##.####",
    "##:##:##",
    "#.#.#",
    "9##.%.%.%",
    "$#,###.##",
    "(####)",
    "(w) [w]",
    "at w",
    "w.w",
    "@w",
    'w = "&&&&&&&&&&"',
)
# Capitalised words that are not names: headings, short sentences, abbreviations.
_CAPITALIZED_TEMPLATES = (
    *"W W W W. W. W, W: I I. W-W III".split(),
    "II-II #.#",
    "W???",
    "W.?",
)
_MAX_LINE_LENGTH = 300


def generate_synthetic_examples(
    docs: DataFrame, count: int = 3_000, seed: int = 0
) -> DataFrame:
    """Generate `count` rows of `text` and `spans` from a sample of up to `count` short lines."""
    lines = docs.select(explode(split(sanitized_text(), "\n")).alias("line"))
    lines = lines.filter(length("line").between(1, _MAX_LINE_LENGTH))
    base_lines = bounded_sample(lines, count)["line"].to_pylist() or [""]
    rng = random.Random(seed)
    rows = [
        _generate_example(base_lines[i % len(base_lines)], rng) for i in range(count)
    ]
    schema = pa.schema({"text": pa.string(), "spans": SPANS_TYPE})
    return docs.sparkSession.createDataFrame(pa.Table.from_pylist(rows, schema))


def _generate_example(line: str, rng: random.Random) -> dict:
    words = line.split(" ")
    insert_index = rng.choice([0, len(words), *rng.choices(range(len(words)), k=4)])
    kind = rng.choice([*_PII_TEMPLATES, *[None] * len(_PII_TEMPLATES)])
    value = _fill_template(
        rng.choice(_PII_TEMPLATES[kind]) if kind else _generate_hard_negative(rng), rng
    )
    prefix = " ".join([*words[:insert_index], *_sample_cue(kind, rng), ""])
    trailing_punct = rng.choice(
        ["", "", "", "", ".", ",", rng.choice(string.punctuation)]
    )
    text = " ".join([prefix + value + trailing_punct, *words[insert_index:]])
    inserted_spans = [Span(kind, len(prefix), len(prefix) + len(value))] if kind else []
    return {"text": text, "spans": inserted_spans + rule_spans(text)}


def _generate_hard_negative(rng: random.Random) -> str:
    if rng.random() < 0.5:
        return rng.choice(_HARD_NEGATIVE_TEMPLATES)
    templates = rng.sample(_CAPITALIZED_TEMPLATES, rng.randint(1, 3))
    return " ".join(rng.choices(templates, k=rng.choice([2, 3, 4, 5, 50])))


def _sample_cue(kind: str | None, rng: random.Random) -> list[str]:
    """Sample a preceding cue word: always for names, sometimes for phone and card numbers."""
    if kind == "name" and rng.random() < 0.7:
        return [rng.choice(CUE_WORDS["title"]).capitalize() + rng.choice([".", ""])]
    if kind == "name" or (kind in CUE_WORDS and rng.random() < 0.4):
        return [rng.choice(CUE_WORDS[kind]).capitalize() + ":"]
    return []


def _fill_template(template: str, rng: random.Random) -> str:
    def random_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase + "é", k=rng.randint(2, 8)))

    generators = {
        "#": lambda: rng.choice(string.digits),
        "%": lambda: str(rng.randrange(256)),
        "&": lambda: f"{rng.randrange(1 << 16):x}",
        "w": random_word,
        "W": lambda: random_word().capitalize(),
        "?": lambda: rng.choice(string.punctuation),
        "I": lambda: rng.choice(string.ascii_uppercase),
    }
    value = "".join(
        generators[char]() if char in generators else char for char in template
    )
    if not template.endswith("!"):
        return value
    return value[:-1] + str(
        -luhn_remainder("".join(filter(str.isdigit, value)) + "0") % 10
    )
