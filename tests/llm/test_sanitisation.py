"""Tests for PII detection against a regex reference, and for disclosure risk on a synthetic corpus. All people are fictional."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from assayline.llm.queries import personal_data
from assayline.llm.sanitisation import sanitise
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_conflicting_columns,
)
from tests.support import collect_sorted_values


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    digits = extract_digits(match)
    checksum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


PII_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_pii_spans(text):
    return ",".join(
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in PII_DETECTORS.items()
        for match in re.finditer(pattern, text if re.search("[0-9@]", text) else "")
        if is_valid(match[0])
    )


def test_query_matches_regex_reference(spark, tmp_path):
    fragments = [
        "ann",
        "@",
        "@test.example",
        ".",
        "_",
        "-",
        " ",
        " ",
        "+",
        "+1 (555) ",
        "1",
        "00255",
        "256",
    ]
    fragments += [
        "10.0.",
        "1.2",
        "4111 1111 1111 1111",
        "5550100",
        "\n",
        "é\U0001f600",
        "٣",
    ]
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "1 " * 50_000,
        "10.0.0.1 é " * 5_000,
        "a@b" + ".c" * 20_000,
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(2, 25))) for _ in range(1500)
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    results_by_id = collect_by_id(personal_data(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        expected_spans, row = reference_pii_spans(text or ""), results_by_id[doc_id]
        assert re.sub(",term:.*", "", row["spans"]) == expected_spans
        assert row["base_sha256"] == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in PII_DETECTORS] == [
            expected_spans.count(kind) for kind in PII_DETECTORS
        ]
    assert all(
        any(row[f"n_{kind}"] for row in results_by_id.values())
        for kind in PII_DETECTORS
    )


def build_corpus_with_pii(spark):
    """Build 100 documents in which each email address appears in three, giving it 3.5 nats of information content.

    A co-occurring term found in four documents discloses 92% of that, and one found in eight discloses 72%.
    "Marwick" shares a prefix with other words in the corpus, while "Zyxwold" does not.
    """
    pii_texts = [
        f"É {letter}: write to Zyxwold Marwick, harbour pilot, at Z.M@post.example today"
        for letter in "abc"
    ]
    background_texts = [
        "Marwick again",
        *["the harbour"] * 5,
        *["É write to a pilot at the markets today"] * 88,
    ]
    return documents(
        spark, pii_texts + background_texts + ["Quillon, at q@post.example"] * 3
    )


def test_generalises_or_removes_identifying_terms_and_preserves_other_documents(spark):
    docs_df = build_corpus_with_pii(spark)
    results_by_id = collect_by_id(
        sanitise(with_conflicting_columns(docs_df, "row spans term entity rank edits"))
    )
    originals_by_id = collect_by_id(docs_df)
    assert (
        results_by_id[1]["text"]
        == "É *: write to [REMOVED] mar*, harbour pilot, at [EMAIL] today"
    )
    spans = [tuple(span.values()) for span in results_by_id[1]["spans"]]
    assert spans == [
        ("email", 49, 65),
        ("term", 2, 3),
        ("term", 14, 21),
        ("term", 22, 29),
    ]
    for doc_id in range(3, 97):
        assert (results_by_id[doc_id]["text"], results_by_id[doc_id]["spans"]) == (
            originals_by_id[doc_id]["text"],
            [],
        )
    assert results_by_id[99]["text"] == "[REMOVED], at [EMAIL]"


def test_masks_terms_that_identify_rare_entities(spark):
    # All names, addresses and numbers are fictional.
    filler = "write to the markets " * 50
    cases = {
        "write to Quillon, q@post.example": "write to [REMOVED], [EMAIL]",
        f"Marwick {filler} +1 555 555 0100": f"mar* {filler} [PHONE]",
        "Zyxwold 10.0.0.1": "[REMOVED] [IP]",
        "write to 10.0.0.1": "write to [IP]",
        "write to k4111111111111111": "write to [REMOVED][CARD]",
    }
    background_texts = [f"{filler} k41abcd"] * 95
    result_df = sanitise(documents(spark, [*cases, *background_texts]))
    assert [text for _, text in collect_sorted_values(result_df, "doc_id", "text")] == [
        *cases.values(),
        *background_texts,
    ]


def test_supports_stricter_threshold_and_custom_generalisation(spark):
    results_by_id = collect_by_id(
        sanitise(
            build_corpus_with_pii(spark),
            max_disclosure=0.7,
            generalise=lambda term: F.lit("<word>"),
        )
    )
    assert (
        results_by_id[0]["text"]
        == "É a: write to <word> <word>, <word> pilot, at [EMAIL] today"
    )


def test_handles_overlapping_spans_and_edge_case_rows(spark):
    texts = [
        "from 10.0.0.1@a.example.",
        "+1 555 555 0100",
        "+1 555 555 0100",
        "1.2.3",
        None,
        "",
    ]
    result_df = sanitise(documents(spark, texts, doc_id=[None, 1, 1, 2, 3, 4]))
    expected = ["[REMOVED] [EMAIL].", "[PHONE]", "[PHONE]", *texts[3:]]
    assert [
        text for _, text in collect_sorted_values(result_df, "doc_id", "text")
    ] == expected
    assert sanitise(documents(spark, [])).isEmpty()
