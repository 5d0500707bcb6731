"""Tests for document, line and substring deduplication against brute-force reference implementations."""

from random import Random
from string import ascii_letters

import pytest

from loafcast.llm import counting, linking, queries, substring_dedup
from loafcast.llm.components import connected_components
from loafcast.llm.jaccard_join import jaccard_components
from loafcast.llm.line_dedup import deduplicate_lines
from loafcast.llm.substring_dedup import remove_repeats
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    apply_char_edits,
    assign_unordered_ids,
    random_text,
    apply_word_edits,
)
from tests.support import create_df


@pytest.fixture
def tiny_parts(monkeypatch):
    """Shrink shards and tiles so that small inputs exercise the code paths for a large, skewed corpus."""
    monkeypatch.setattr(counting, "SHARD_BYTES", 10_000)
    monkeypatch.setattr(linking, "SIDE_ITEMS", 8)
    monkeypatch.setattr(linking, "CROWD_GROWTH", 4)
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 1_000)
    monkeypatch.setattr(substring_dedup, "MERGE_WINDOWS", 500)


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = Random(0).sample(range(1000), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(2001, 2100)),
        (3000, 3001),
        (3001, 3000),
    ]
    actual = dict(
        connected_components(
            create_df(spark, edges, "a long, b long"), task_links=30
        ).collect()
    )
    expected = brute_force.smallest_reachable(
        {node for edge in edges for node in edge}, edges
    )

    assert actual.keys() == expected.keys()
    assert (
        len({(actual[node], expected[node]) for node in actual})
        == len(set(actual.values()))
        == 3
    )


def test_jaccard_components_match_brute_force(spark, tiny_parts):
    rng = Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One two",
        "ONE  two\n",
        "one two three",
        "two one",
    ]
    template, chain_text, long_text = (
        random_text(rng, 60),
        random_text(rng, 90),
        random_text(rng, 30_000),
    )
    for original in (random_text(rng, n_words) for n_words in (8, 30, 100, 100, 200)):
        texts += [apply_word_edits(rng, original, rng.randint(0, 7)) for _ in range(40)]
    texts += [f"{template} {random_text(rng, rng.randint(5, 30))}" for _ in range(40)]
    texts += [chain_text := apply_word_edits(rng, chain_text, 2) for _ in range(25)]
    texts += [
        long_text,
        apply_word_edits(rng, long_text, 300),
        f"{long_text[: len(long_text) // 2]} {random_text(rng, 15_000)}",
    ]
    # A Jaccard similarity of 3/4 is exactly at the threshold; 3/5 is below it.
    texts += ["a b c d e f g", "a b c d e f g h", "k l m n o p q", "k l m n o p q r s"]
    texts = assign_unordered_ids(texts)

    rows = jaccard_components(documents(spark, texts)).collect()
    expected = brute_force.jaccard_components(texts)
    component_ids = [component_id for _, component_id in expected.values()]
    assert sorted(rows) == [
        (doc_id, *values, component_ids.count(values[1]))
        for doc_id, values in sorted(expected.items())
    ]


def test_line_dedup_keeps_first_of_near_duplicates(spark, tiny_parts):
    rng = Random(3)
    originals = [
        random_text(rng, 30)[:length]
        for length in (5, 29, 30, 31, 33, 47, 48, 63, 64, 65, 127, 129)
    ]
    lines = [
        apply_char_edits(rng, line, rng.randint(0, 5))
        for line in originals
        for _ in range(12)
    ]
    lines += [f"{originals[-1][:45]} {random_text(rng, 2)}" for _ in range(30)] + [
        "",
        " ",
        "\r",
    ] * 5
    rng.shuffle(lines)
    texts = assign_unordered_ids(
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            *("\n".join(lines[start::40]) for start in range(40)),
        ]
    )

    rows = deduplicate_lines(documents(spark, texts)).collect()
    assert {
        row.doc_id: row.text for row in rows
    } == brute_force.remove_near_duplicate_lines(texts, 3, 30)
    assert all(
        row.n_lines - row.n_removed == row.text.count("\n") + 1
        for row in rows
        if row.text
    )


def test_line_dedup_avoids_all_pairs_comparison_for_shared_prefix(
    spark, tiny_parts, monkeypatch
):
    rng = Random(5)
    assignment_counts = []
    original_links = linking._links
    prefix = random_text(rng, 30)[:70]
    originals = [
        prefix + "".join(rng.choices(ascii_letters, k=rng.randint(24, 28)))
        for _ in range(300)
    ]
    texts = assign_unordered_ids(
        [
            *originals,
            *(
                apply_char_edits(rng, line, rng.randint(1, 5))
                for line in originals[:100]
            ),
        ]
    )
    monkeypatch.setattr(
        linking,
        "_links",
        lambda df, *args: assignment_counts.append(df.count())
        or original_links(df, *args),
    )

    rows = deduplicate_lines(documents(spark, texts)).collect()
    assert {
        row.doc_id: row.text for row in rows
    } == brute_force.remove_near_duplicate_lines(texts, 3, 30)
    # An all-pairs comparison would produce about a hundred tile assignments per line.
    assert sum(assignment_counts) < 10 * len(texts)


def test_line_dedup_is_exact_when_lines_differ_in_one_short_field(spark, tiny_parts):
    rng = Random(6)
    texts = assign_unordered_ids(
        [f"Crate {rng.randrange(10**7):07} left the bakery at dawn" for _ in range(70)]
    )
    rows = deduplicate_lines(documents(spark, texts)).collect()
    assert {
        row.doc_id: row.text for row in rows
    } == brute_force.remove_near_duplicate_lines(texts, 3, 30)


@pytest.mark.parametrize("size", [21, 400])
def test_substring_dedup_matches_brute_force(spark, tiny_parts, size):
    rng = Random(4)
    passage = random_text(rng, 150, "south")
    single_doc_passage = random_text(rng, 100)
    ascii_text = random_text(rng, 200).replace("ö", "o")
    texts = [
        f"{random_text(rng, 40)}{passage[rng.randrange(99) :]}{random_text(rng, 40)}"
        for _ in range(30)
    ]
    texts += [apply_char_edits(rng, passage, 2) for _ in range(10)]
    texts += [
        *EDGE_CASE_TEXTS,
        f"{single_doc_passage}|{single_doc_passage}",
        "b" * size,
        "c" * (size + 1),
        ("de" * size)[: size + 2],
    ]
    # Shared substrings that are exactly long enough, one byte too short, and long enough only across a document boundary.
    texts += [
        f"<{ascii_text[:size]}>",
        f"[{ascii_text[:size]}]",
        f"<{ascii_text[-size + 1 :]}>",
        f"[{ascii_text[-size + 1 :]}]",
    ]
    texts += [
        ascii_text[-size + 1 :],
        ascii_text[-size + 1 :] + "\n",
        f"{random_text(rng, 20_000)} {passage}",
    ]
    texts = assign_unordered_ids(texts)

    rows = remove_repeats(documents(spark, texts), size).collect()
    actual = {
        row.doc_id: (list(map(tuple, row.spans)), bytes(row.kept)) for row in rows
    }
    assert actual == brute_force.remove_repeated_spans(texts, size)
    assert all(row.n_bytes == len((texts[row.doc_id] or "").encode()) for row in rows)


def test_substring_dedup_threshold_counts_bytes_not_words(spark, tmp_path):
    def make_passage(word_length):
        return " ".join(
            "".join(rng.choices(ascii_letters, k=word_length)) for _ in range(60)
        )

    # Synthetic 60-word passages of 299 and 419 bytes, each appearing in two documents.
    rng = Random(5)
    short_passage = make_passage(4)
    long_passage = make_passage(6)
    texts = [
        f"({short_passage})",
        f"[{short_passage}]",
        f"({long_passage})",
        f"[{long_passage}]",
        make_passage(9),
    ]
    create_df(spark, enumerate(texts), "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    rows = queries.repeated_substrings(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.n_removed for row in rows] == [0, 0, 419, 419, 0]
    assert [row.n_bytes for row in rows] == [len(text) for text in texts]
