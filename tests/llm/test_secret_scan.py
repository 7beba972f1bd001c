"""Tests for the keyword-based secret scan against a full-text regex reference. All credentials are fake."""

import hashlib
import random
import re
import zlib

from assayline.llm.checksums import (
    BASE58,
    BASE62,
    has_crc32_suffix,
    is_base58check,
    is_bech32,
)
from assayline.llm.queries import secret_scan
from assayline.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_conflicting_columns,
)
from tests.support import collect_sorted_values

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def reference_secret_spans(text):
    spans = [
        (m.start(), 0, m.end())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 12
    ]
    spans += [
        (m.start(), 1, m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    spans += [
        (m.start(), 2, m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 16
    ]
    return ",".join(
        f"{('assign', 'access', 'hex')[kind]}:{start}:{end}"
        for start, kind, end in sorted(spans)
    )


def spelled(number, alphabet, width):
    return "".join(
        alphabet[number // len(alphabet) ** exponent % len(alphabet)]
        for exponent in reversed(range(width))
    )


def make_crc_token(prefix):
    body = "MadeUpForTheTest".ljust(30, "X")
    return prefix + body + spelled(zlib.crc32(body.encode()), BASE62, 6)


def wallet_key():
    payload = bytes.fromhex("0488ade4") + bytes(74)
    return spelled(
        int.from_bytes(
            payload + hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
        ),
        BASE58,
        111,
    )


def test_query_matches_full_text_regex_reference(spark, tmp_path):
    fragments = [
        "token",
        "secre",
        "PassWD",
        "api_key",
        "APIKEY",
        "toKen",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "İ\U0001f600",
    ]
    fragments += ["AKIA", "akia", "TESTTEST", "0123abcd", "0123abcd", "token=", "x.y/z"]
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "token=" * 50_000,
        "a" * 16,
        *("".join(rng.choices(fragments, k=40)) for _ in range(1500)),
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    results_by_id = collect_by_id(secret_scan(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        expected_spans = reference_secret_spans(text or "")
        counts = {
            f"n_{kind}": expected_spans.count(kind)
            for kind in ("assign", "access", "hex")
        }
        digest = hashlib.sha256(expected_spans.encode()).hexdigest()
        assert results_by_id[doc_id] == {
            "doc_id": doc_id,
            **counts,
            "base_sha256": digest,
            "spans": expected_spans,
        }
    assert all(
        any(row[column] for row in results_by_id.values())
        for column in ("n_assign", "n_access", "n_hex")
    )


def test_detects_tokens_only_with_valid_checksum(spark):
    tokens = [make_crc_token("ghp_"), make_crc_token("npm_"), wallet_key()]
    pem_key = (
        "-----BEGIN TEST PRIVATE KEY-----\nbWFkZSB1cA==\n-----END TEST PRIVATE KEY-----"
    )
    texts = [
        f"é {token} "
        for token in [
            *tokens,
            pem_key,
            *(token[:20] + "2" + token[21:] for token in tokens),
            pem_key[:50],
        ]
    ]
    actual = collect_sorted_values(
        find_secrets(with_conflicting_columns(documents(spark, texts), "secrets")),
        "doc_id",
        "secrets",
    )
    kinds = ("github_token", "npm_token", "wallet_key", "private_key")
    expected = [
        [{"kind": kind, "start": 2, "end": 2 + len(token)}]
        for kind, token in zip(kinds, [*tokens, pem_key])
    ]
    assert [spans for _, spans in actual] == expected + [[]] * 4


def test_checksum_validators_match_published_test_vectors():
    assert is_bech32("A12UEL5L") and is_bech32(
        "abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw"
    )
    assert is_base58check("1111111111111111111114oLvT2")
    assert not is_bech32("A12UEL5M") and not is_base58check(
        "1111111111111111111114oLvT3"
    )
    assert not has_crc32_suffix("ghp_" + "a" * 36)


def test_redaction_merges_overlaps_and_preserves_rows_and_schema(spark):
    texts = [
        f"é token = {'ab' * 9} and {make_crc_token('ghs_')}.",
        None,
        "",
        "clean",
        "clean",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, doc_id=[0, 1, 2, None, None], n_chars=[9] * 5),
        "before after",
    )
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    assert collect_sorted_values(redacted_df, "doc_id", "text", "n_chars") == [
        (None, "clean", 9),
        (None, "clean", 9),
        (0, "é [SECRET] and [SECRET].", 24),
        (1, None, 9),
        (2, "", 9),
    ]
    assert redact_secrets(documents(spark, [])).isEmpty()
