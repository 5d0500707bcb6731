"""Synthetic labelled examples for training the PII classifier when no annotated data is available.

Each example surrounds one generated value with a few corpus words. The value is either PII in a
common format or a hard negative. All values are random and do not come from real people.
"""

import re
from collections.abc import Iterator, Sequence
from random import Random
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loafcast.llm.batches import Columns, map_batches
from loafcast.llm.corpus import bounded_sample
from loafcast.llm.pii_spans import CONTEXT_KEYWORDS, KINDS, luhn_sum

NUM_EXAMPLES = 6000
_FILLER_TEXTS = 100
_FILLER_WORDS = 40

# Templates by kind. '#' is any digit, 'N' is a digit from 2 to 9, and a name in braces is a random value.
_VALUE_TEMPLATES = {
    "email": (
        "{word}@{word}.{tld}",
        "{word}.{word}##@{word}.{word}.{tld}",
        "{word}é{word}@{word}.{tld}",
        "{word} @ {word}.{tld}",
        "{word} [at] {word} [dot] {tld}",
        "{word}(at){word}.{tld}",
        "{word}.{word}[at]{word}[.]{tld}",
        "{word} (AT) {word} (DOT) {tld}",
    ),
    "ip": (
        "{byte}.{byte}.{byte}.{byte}",
        "{byte}[.]{byte}[.]{byte}[.]{byte}",
        "{byte}.{byte}.{byte}[.]{byte}",
        "{hex}:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}",
        "2001:{hex}::{hex}:{hex}",
        "fe80::{hex}:{hex}:{hex}:{hex}",
    ),
    "card": (
        "4###############",
        "5### #### #### ####",
        "4###-####-####-####",
        "4###.####.####.####",
        "5###/####/####/####",
        "4###_####_####_####",
        "37## ###### #####",
        "4###  ####  ####  ####",
    ),
    "phone": (
        "+1 (N##) N##-####",
        "+N# ## ### ####",
        "+N##########",
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "1-N##-N##-####",
        "0N## ### ####",
        "0N ## ## ## ##",
        "0N#/#######",
        "(+N#) ### ### ###",
        "00N# ### #######",
    ),
    "other": (
        "{year}-{month}-{day}",
        "{day}.{month}.{year}",
        "{month}/{day}/{year}",
        "{year}-{year}",
        "({year}) ##-##",
        "{year}-{month}-{day} 1#:3#:0#",
        "1#:2#:4#",
        "N ### ###",
        "N#.###.###",
        "N.###.###.9##",
        "N####.##",
        "N.#########",
        "978-#-###-#####-#",
        "N######",
        "N#########",
        "1############",
        "N###############",
        "N### #### #### ####",
        "N##-#######-#######",
        "N#.#.N##.9##",
        "N# N# N# N# N#",
        "N####-####",
        "{word}@N#",
        "{word} @{word}",
        "{word} @ N#.##",
        "{word}@{word}",
        "{year} {year} {year}",
    ),
}


def generate_synthetic_examples(
    docs: DataFrame, num_examples: int = NUM_EXAMPLES
) -> DataFrame:
    """Generate `num_examples` rows of `text` and ground-truth `spans`. Deterministic for a given corpus."""
    sample = bounded_sample(
        docs.select(F.col("text").cast("string")).dropna(), _FILLER_TEXTS
    )
    words = F.slice(
        F.regexp_extract_all("text", F.lit(r"\p{L}{1,20}[.,]?"), 0), 1, _FILLER_WORDS
    )
    filler_words = sorted(
        {word for row in sample.select(words).collect() for word in row[0]}
    ) or ["text"]

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            examples = [
                _generate_example(Random(seed), filler_words)
                for seed in batch["id"].to_pylist()
            ]
            yield {
                "text": [text for text, _ in examples],
                "spans": [spans for _, spans in examples],
            }

    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    return map_batches(docs.sparkSession.range(num_examples), generate_batches, schema)


def _generate_example(
    rng: Random, filler_words: Sequence[str]
) -> tuple[str, list[tuple[str, int, int]]]:
    kind = rng.choice(KINDS) if rng.random() < 0.5 else "other"
    keyword = rng.choice(
        CONTEXT_KEYWORDS[
            kind if rng.random() < 0.9 else rng.choice(list(CONTEXT_KEYWORDS))
        ]
    )
    words = [
        *rng.choices(filler_words, k=rng.randrange(6)),
        *rng.choice([[], [], [keyword], [f"{keyword.title()}:"]]),
    ]
    prefix = "".join(f"{word} " for word in words)
    value = _generate_value(rng, kind)
    suffix = rng.choice(
        ["", "", ".", ",", ")", "!!", " 09/29" if kind == "card" else ";"]
    )
    text = " ".join(
        [prefix + value + suffix, *rng.choices(filler_words, k=rng.randrange(6))]
    )
    return text, (
        [] if kind == "other" else [(kind, len(prefix), len(prefix) + len(value))]
    )


def _generate_value(rng: Random, kind: str) -> str:
    generators = {
        "#": lambda: rng.randrange(10),
        "N": lambda: rng.randrange(2, 10),
        "{word}": lambda: "".join(rng.choices(ascii_lowercase, k=rng.randrange(3, 10))),
        "{tld}": lambda: rng.choice(["com", "org", "net", "de", "fr", "info"]),
        "{byte}": lambda: rng.randrange(256),
        "{hex}": lambda: f"{rng.randrange(1 << rng.choice([8, 16, 16])):x}",
        "{year}": lambda: rng.randrange(1950, 2040),
        "{month}": lambda: f"{rng.randrange(1, 13):02}",
        "{day}": lambda: f"{rng.randrange(1, 29):02}",
    }
    value = re.sub(
        r"[#N]|\{\w+\}",
        lambda match: str(generators[match[0]]()),
        rng.choice(_VALUE_TEMPLATES[kind]),
    )
    if kind == "card":
        return f"{value[:-1]}{-luhn_sum(re.sub('[^0-9]', '', value[:-1]) + '0') % 10}"
    return value
