"""Sample texts for tests. All texts, including any PII in them, are synthetic."""

from random import Random

from pyspark.sql import functions as F

from tests.support import create_df

SYLLABLES = {
    "north": ["ska", "rn", "tor", "vi", "gg", "ald", "ström", "be"],
    "south": ["la", "mi", "qué", "so", "ña", "ri", "do", "be"],
    "east": ["ко", "ва", "ли", "ст", "жа", "но", "ре", "ты"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b",
    "x",
    "Ünï ÜNÏ ünï\u00a0b 🍞 \r\n\n",
    "a" * 3000,
    "to be " * 700,
    "\n" * 50,
]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = [
    "doc",
    "row",
    "copy",
    "lines",
    "removed",
    "found",
    "score",
    "size",
    "first",
    "spans",
    "host",
    "a.b",
]


def random_text(rng, n_words, language="north"):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_word_edits(rng, text, max_edits):
    """Apply up to `max_edits` random word substitutions, deletions or insertions."""
    words = text.split(" ")
    for _ in range(max_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [random_text(rng, 1)] * rng.randint(0, 1)
    return " ".join(words)


def apply_char_edits(rng, text, max_edits):
    """Apply up to `max_edits` random character substitutions, deletions or insertions."""
    for _ in range(max_edits):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", "q", "é", "🍞"])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def assign_unordered_ids(texts):
    """Return the texts keyed by random IDs that are independent of input order."""
    return dict(zip(Random(0).sample(range(-50, 10 * len(texts)), len(texts)), texts))


def documents(spark, texts):
    """Create a multi-partition DataFrame from a dict of texts by ID or from (doc_id, text) pairs."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    return create_df(spark, pairs, "doc_id long, text string").repartition(3)


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("ours") for name in CONFLICTING_COLUMNS})
