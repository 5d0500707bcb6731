"""Tests for URL filtering, benchmark decontamination, PII redaction and quality filtering."""

from random import Random

import numpy as np
import pytest

from loafcast.llm.decontamination import SeedScheme, find_contamination
from loafcast.llm.pii import fit_pii_model, redact_pii
from loafcast.llm.pii_examples import generate_synthetic_examples
from loafcast.llm.quality import fit_log_ratios, evaluate_quality
from loafcast.llm.queries import URL_RULES
from loafcast.llm.url_filter import (
    ALLOW,
    BLOCK,
    PropagationSettings,
    Rule,
    filter_urls,
    host_reputation,
)
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    assign_unordered_ids,
    random_text,
)
from tests.support import assert_same_rows, get_physical_plan, create_df

PAGES_SCHEMA = "page_id long, url string, html string"


def test_longest_rule_matching_host_or_parent_domain_takes_precedence(spark):
    cases = {
        "http://A.Example.ORG/en/12?q=/x#y": (
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/en/21": ("example.org", "/en/21", "org/", ALLOW),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
        "x://Éa.com/de/\n://b.org/": ("Éa.com", "/de/\n://b.org/", "com/de/", BLOCK),
        "http://b.com/DE/": ("b.com", "/DE/", None, ALLOW),
        "http://c.org?/es/": ("c.org", "", None, ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages_df = create_df(
        spark, [(page_id, url, None) for page_id, url in enumerate(cases)], PAGES_SCHEMA
    )
    result_df = filter_urls(pages_df, URL_RULES).drop("trust", "distrust")
    assert_same_rows(
        result_df,
        [(page_id, *expected) for page_id, expected in enumerate(cases.values())],
    )


def test_hosts_linking_to_blocked_hosts_are_blocked_unless_linked_from_trusted_hosts(
    spark,
):
    links = {
        "good": "friend",
        "bad": "victim",
        "farm": "BAD",
        "feeder": "farm",
        "friend": "bad",
        "victim": "victim",
    }
    html_template = (
        "<p>" * 50_000
        + '<a class="x" HREF=\'https://{}.net/a\'>here</a> <a href="/bad.net">and here</a>'
    )
    pages_df = create_df(
        spark,
        [
            (0, f"http://{host}.net/", html_template.format(target))
            for host, target in links.items()
        ],
        PAGES_SCHEMA,
    )
    rules = [Rule(ALLOW, "good.net"), Rule(ALLOW, "bad.net"), Rule(BLOCK, "bad.net")]
    blocked_df = filter_urls(pages_df, rules).where("verdict = 'block'").select("host")
    assert_same_rows(blocked_df, [("bad.net",), ("farm.net",), ("feeder.net",)])


def test_reputation_equals_power_iteration_in_both_directions(spark):
    rng = np.random.default_rng(0)
    propagation = PropagationSettings(hops=3)
    adjacency = rng.random((12, 12)) < 0.2
    weights = rng.random((2, 12))
    links_df = create_df(
        spark,
        [(str(a), str(b)) for a, b in np.argwhere(adjacency)],
        "source string, target string",
    )
    seeds_df = create_df(
        spark,
        zip(map(str, range(12)), *weights),
        "host string, trust double, distrust double",
    )

    def propagate(seed_scores, edges):
        transition = (
            propagation.damping
            * edges
            / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        )
        return sum(
            seed_scores @ np.linalg.matrix_power(transition, hops)
            for hops in range(propagation.hops + 1)
        )

    expected = zip(
        map(str, range(12)),
        propagate(weights[0], adjacency),
        propagate(weights[1], adjacency.T),
    )
    assert_same_rows(host_reputation(links_df, seeds_df, propagation), expected)


def test_seed_scheme_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        SeedScheme(masks=("11111",))


def test_contamination_matches_brute_force(spark):
    rng = Random(5)
    items = [random_text(rng, n_words) for n_words in (6, 7, 9, 12, 13, 14, 30)] + [
        None,
        "",
    ]

    def make_noisy_quote(item):
        words = item.split()[rng.randint(0, 1) :]
        for _ in range(rng.randint(0, len(words) // 3)):
            words[rng.randrange(len(words))] = "swapped"
        return " ".join(
            [
                random_text(rng, rng.randint(0, 9)),
                ", ".join(words).title(),
                random_text(rng, 3),
            ]
        )

    texts = assign_unordered_ids(
        [
            *EDGE_CASE_TEXTS,
            *items[:7],
            *(make_noisy_quote(item) for item in items[:7] for _ in range(15)),
        ]
    )
    texts[9000] = f"{random_text(rng, 20_000)} {items[6]}"
    benchmark_df = create_df(
        spark, enumerate(items + items), "item_id long, text string"
    )
    rows_by_id = {
        row.doc_id: row
        for row in find_contamination(documents(spark, texts), benchmark_df).collect()
    }

    expected = {
        doc_id: any(brute_force.overlaps(text, item) for item in items)
        for doc_id, text in texts.items()
    }
    assert {doc_id: row.contaminated for doc_id, row in rows_by_id.items()} == expected
    assert 30 < sum(expected.values()) < 90
    assert rows_by_id[9000].overlaps == [(6, 20_000, 20_030)]


@pytest.fixture(scope="module")
def pii_model(spark):
    return fit_pii_model(
        generate_synthetic_examples(
            documents(spark, assign_unordered_ids([random_text(Random(6), 300)]))
        )
    )


def test_redacts_obfuscated_pii_without_false_positives(spark, pii_model):
    # All addresses and numbers here are synthetic.
    cases = {
        "🍞 ann@example.com, 10.0.0.1\n4111 1111 1111 1111 or +1 (555) 555-0100": "🍞 [EMAIL], [IP]\n[CARD] or [PHONE]",
        "Write to anna [at] example [dot] com today": "Write to [EMAIL] today",
        "Write to joséa@example.com today": "Write to [EMAIL] today",
        "Call (555) 555-0100 or 555-555-0199.": "Call [PHONE] or [PHONE].",
        "The server 192[.]0[.]2[.]44 and 2001:db8::8a2e:7334 too": "The server [IP] and [IP] too",
        "Card: 4111.1111.1111.1111": "Card: [CARD]",
        "x " * 200_000 + "ann@example.com": "x " * 200_000 + "[EMAIL]",
    }
    non_pii_texts = [
        "On 2021-03-04 we sold 1 250 000 loaves",
        "Order 4111111111111112",
        "ISBN 978-3-161-48410-0",
    ]
    cases |= {
        text: text
        for text in [
            *non_pii_texts,
            "install lib@latest now",
            "at 12:30:45",
            *EDGE_CASE_TEXTS,
        ]
    }
    texts = assign_unordered_ids(list(cases))
    redacted_df = redact_pii(
        create_df(spark, texts.items(), "doc_id long, text string"), pii_model
    )

    assert "Exchange" not in get_physical_plan(redacted_df)
    for row in redacted_df.collect():
        assert row.text == cases[texts[row.doc_id]]
        assert [
            span[:3] for span in row.spans if span.certain
        ] == brute_force.well_formed_spans(texts[row.doc_id])


def test_held_out_examples_are_redacted_with_high_recall_and_precision(
    spark, pii_model
):
    held_out = generate_synthetic_examples(
        documents(spark, {1: random_text(Random(7), 99, "south")}), 7000
    ).collect()[6000:]
    rows = redact_pii(
        documents(spark, dict(enumerate(row.text for row in held_out))), pii_model
    ).collect()
    flagged_ids = {row.doc_id for row in rows if row.spans}
    expected_ids = {doc_id for doc_id, row in enumerate(held_out) if row.spans}
    assert len(flagged_ids & expected_ids) > 0.95 * max(
        len(flagged_ids), len(expected_ids)
    )


def test_quality_metrics_are_exact_and_junk_scores_below_unlabelled_clean_text(spark):
    rng = Random(8)
    clean_texts = [random_text(rng, 200) for _ in range(120)]
    junk_texts = [random_text(rng, 200).upper().replace(" ", "!! ") for _ in range(20)]
    boundary_texts = [
        random_text(rng, 49),
        random_text(rng, 50),
        "a b c <d>\n\n\na b c <d>\nA b c\n \n ",
        random_text(rng, 30_000),
    ]
    texts = dict(
        enumerate([*clean_texts, *junk_texts, *boundary_texts, *EDGE_CASE_TEXTS])
    )
    docs_df = documents(spark, texts)
    trusted_ids_df = create_df(spark, zip([*range(60), 0, None, -1]), "doc_id long")
    rows_by_id = {
        row.doc_id: row
        for row in evaluate_quality(
            docs_df, fit_log_ratios(docs_df, trusted_ids_df)
        ).collect()
    }

    assert {doc_id: row[1:7] for doc_id, row in rows_by_id.items()} == {
        doc_id: brute_force.quality_metrics(texts[doc_id]) for doc_id in texts
    }
    assert [doc_id for doc_id in texts if rows_by_id[doc_id].kept] == [
        *range(120),
        141,
        143,
    ]
    assert rows_by_id[144].score == 0
