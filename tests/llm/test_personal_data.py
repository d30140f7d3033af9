"""Tests for PII detection and masking. All addresses, numbers and codes are synthetic."""

import time

from hypothesis import given, settings
from hypothesis import strategies as st

from factload.llm.identifiers import find_mentions, recognised
from factload.llm.personal_data import find_personal_data, mask_personal_data
from tests.llm.brute_force import find_pii_by_regex
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import assert_rows_equal, make_df

FRAGMENTS = [
    *"@.-+ (a_%é🙂٣",
    "0",
    "1.",
    "255",
    "256",
    "0007",
    "4242",
    "4242 ",
    "b.c",
    "@d.e",
]


def learned(rows, **options):
    texts = dict(rows)
    report = find_personal_data(documents(rows), **options).collect()
    spans = [
        (texts[doc_id], span)
        for doc_id, spans in report
        for span in spans
        if span.learned
    ]
    return {(text[span.start : span.end], span.kind) for text, span in spans}


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=24).map("".join))
def test_detection_matches_reference_regexes(text):
    assert recognised(text) == find_pii_by_regex(text)


def test_validates_each_pii_type_and_allows_overlapping_spans():
    text = "🙂 a@b.org 10.0.0.255 10.0.0.256, 4242-4242-4242-4242, 4242424242424241 +424242424242"
    assert [kind for _, _, kind in recognised(text)] == [
        "email",
        "ip",
        "card",
        "phone",
        "card",
    ]
    assert recognised(text) == find_pii_by_regex(text)


def test_repetitive_input_is_scanned_in_subquadratic_time():
    start_time = time.process_time()
    for fragment in ("a", "1", "1.", "a.", "@", "a@", "+1", "1 ", "-", "(1"):
        find_mentions(fragment * 100_000 + "x @")
    assert time.process_time() - start_time < 20


def test_discovered_values_bootstrap_new_patterns(spark):
    local_numbers = [f"555-01{number:02d}" for number in range(30)]
    texts = [f"Ring me on +44 20 7946 {number:04d} tonight" for number in range(300)]
    texts += [f"ring me on {number}" for number in local_numbers]
    texts += [f"Fax: {number}" for number in [*local_numbers, "555-0999"]]
    texts += [f"Order no. 70{number:04d} shipped" for number in range(30)]
    texts += ["Invoice +44 20 7946 0001"] * 50 + ["Invoice 2024-0001"]
    assert learned(list(enumerate(texts))) == {
        (number, "phone") for number in [*local_numbers, "555-0999"]
    }


def test_learns_new_pii_type_from_seed_values(spark):
    codes = [f"CU-{number}X" for number in range(1000, 1012)]
    rows = list(
        enumerate([*(f"Customer number {code}." for code in codes), "Model XR-2000Z."])
    )
    seeds_df = make_df(
        "value string, kind string",
        [(code, "customer") for code in [*codes[:10], None]],
    )
    assert learned(rows, seeds=seeds_df) == {(code, "customer") for code in codes}


def test_named_credentials_bootstrap_secret_detection_in_other_contexts(spark):
    secrets = [f"k3y{number}z" for number in range(100, 110)]
    texts = [f'password = "{secret}"' for secret in secrets[:9]] + [
        f"Bearer {secret}" for secret in secrets
    ]
    assert learned(list(enumerate(texts))) == {(secret, "secret") for secret in secrets}


def test_adjacent_numbers_are_masked_separately(spark):
    card = "4242424242424242"
    phone = "+1 (202) 555-0100"
    order = "1000000000000001"
    raw = [
        f"{order} {card}.",
        f"{phone} {card}",
        f"{card} {card} 7",
        f"{order} {order} 12 34",
    ]
    masked = [f"{order} [CARD].", "[PHONE] [CARD]", "[CARD] [CARD] 7", raw[3]]
    assert not any(map(recognised, raw))
    assert_rows_equal(
        mask_personal_data(documents(enumerate(raw))), documents(enumerate(masked))
    )


def test_masking_changes_only_pii_spans(spark):
    raw = [
        "é a@b.org, 10.0.0.1.",
        "+424242424242 or 4242424242424241",
        "x" * 300_000 + " c@d.eu",
    ]
    masked = [
        "é [EMAIL], [IP].",
        "[PHONE] or 4242424242424241",
        "x" * 300_000 + " [EMAIL]",
    ]
    raw, masked = [*raw, "+1 (202) 555-0100 192.0.2.100"], [*masked, "[PHONE] [IP]"]
    rows, expected = (
        [*zip([None, 1, 1, 2], texts), *EDGE_CASE_ROWS] * 2 for texts in (raw, masked)
    )
    assert_rows_equal(mask_personal_data(documents(rows)), documents(expected))


def test_edge_case_rows_and_empty_input_produce_no_spans(spark):
    assert_rows_equal(
        find_personal_data(documents(EDGE_CASE_ROWS)),
        [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS],
    )
    assert find_personal_data(documents()).isEmpty()
