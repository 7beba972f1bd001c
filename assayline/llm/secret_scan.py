"""Credential detection and redaction.

An Aho-Corasick automaton finds all detector keywords in one pass. A detector's regex is evaluated only at offsets
where one of its keywords starts, and a match is reported only if it passes the detector's validation, which for
modern token formats verifies an embedded checksum. Rows are scanned independently, so no shuffle is needed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from assayline.llm.checksums import has_crc32_suffix, is_base58check, is_bech32
from assayline.llm.frames import with_text
from assayline.llm.words import make_text_udf

Span = tuple[str, int, int]

# Bare hex keys have no keyword, so the start of a run of 16 or more hex digits acts as a pseudo-keyword.
HEX_RUN = "<hex run>"
_HEX_SHAPE = bytes(
    ord("x" if chr(code) in "0123456789abcdef" else " ") for code in range(256)
)
_HEX_RUN_SHAPE = b" " + b"x" * 16

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


@dataclass(frozen=True)
class Detector:
    """A detection rule for one kind of secret.

    Every match of ``pattern`` must start with one of the ``keywords``, which are given in lower case and matched
    case-insensitively. Non-ASCII characters are replaced with ``?`` before matching.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    accepts: Callable[[re.Match], bool] = bool


GENERIC_DETECTORS = (
    Detector(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    Detector("access", ("akia",), r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    Detector("hex", (HEX_RUN,), r"[0-9a-f]{16,}"),
)

FORMAT_DETECTORS = (
    Detector(
        "github_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"gh[pousr]_[0-9A-Za-z]{36}",
        lambda match: has_crc32_suffix(match[0]),
    ),
    Detector(
        "npm_token",
        ("npm_",),
        r"npm_[0-9A-Za-z]{36}",
        lambda match: has_crc32_suffix(match[0]),
    ),
    Detector(
        "age_key",
        ("age-secret-key-1",),
        r"AGE-SECRET-KEY-1[02-9AC-HJ-NP-Z]{58}",
        lambda match: is_bech32(match[0]),
    ),
    Detector(
        "wallet_key",
        ("xprv", "yprv", "zprv"),
        r"[xyz]prv[1-9A-HJ-NP-Za-km-z]{107}",
        lambda match: is_base58check(match[0]),
    ),
    Detector(
        "private_key",
        ("-----begin ",),
        r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?)-----(?:[^-]++|-(?!----))++-----END \1-----",
    ),
)

DETECTORS = GENERIC_DETECTORS + FORMAT_DETECTORS


def find_secrets(
    documents: DataFrame, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Add a ``secrets`` column of ``(kind, start, end)`` spans, ordered by start and then detector.

    Offsets are in code points, end exclusive. Matches of one kind are leftmost and non-overlapping; a match that
    fails validation still consumes its characters. Matches of different kinds may overlap. Null or empty text has
    no matches. All rows and columns are preserved, except that an existing ``secrets`` column is overwritten.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        scanner = _SecretScanner(detectors)
        return pa.array(
            [scanner.spans(text or "") for text in texts.to_pylist()], _SPANS_TYPE
        )

    scan_udf = make_text_udf(
        scan_batch, "array<struct<kind:string,start:long,end:long>>"
    )
    return documents.withColumn("secrets", scan_udf("text"))


def redact_secrets(
    documents: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, with ``mask``. Other text and nulls are unchanged."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        scanner = _SecretScanner(detectors)
        return pa.array(
            [
                text and _mask_spans(text, scanner.spans(text), mask)
                for text in texts.to_pylist()
            ],
            pa.string(),
        )

    return with_text(documents, make_text_udf(redact_batch, "string")("text"))


class _SecretScanner:
    def __init__(self, detectors: Sequence[Detector]) -> None:
        self.detectors = detectors
        self.patterns = [re.compile(detector.pattern) for detector in detectors]
        self.automaton = ahocorasick.Automaton()
        self.listeners: dict[str, list[int]] = {HEX_RUN: []}
        for detector_idx, detector in enumerate(detectors):
            for keyword in detector.keywords:
                self.listeners.setdefault(keyword, []).append(detector_idx)
        for keyword in self.listeners:
            self.automaton.add_word(keyword, keyword)
        self.automaton.make_automaton()

    def spans(self, text: str) -> list[Span]:
        # Encoding one byte per code point preserves offsets and limits case folding to ASCII.
        ascii_bytes = text.encode("ascii", "replace")
        hits = sorted(
            (start, detector_idx)
            for start, keyword in self._hits(ascii_bytes)
            for detector_idx in self.listeners[keyword]
        )
        secret_spans = []
        ascii_text = ascii_bytes.decode()
        resume_at = [0] * len(self.detectors)
        for start, detector_idx in hits:
            if start >= resume_at[detector_idx] and (
                match := self.patterns[detector_idx].match(ascii_text, start)
            ):
                resume_at[detector_idx] = match.end()
                if self.detectors[detector_idx].accepts(match):
                    secret_spans.append(
                        (self.detectors[detector_idx].kind, start, match.end())
                    )
        return secret_spans

    def _hits(self, ascii_bytes: bytes) -> Iterator[tuple[int, str]]:
        for last_idx, keyword in self.automaton.iter(ascii_bytes.lower().decode()):
            yield last_idx + 1 - len(keyword), keyword
        hex_mask = b" " + ascii_bytes.translate(_HEX_SHAPE)
        start = -1
        while (start := hex_mask.find(_HEX_RUN_SHAPE, start + 1)) >= 0:
            yield start, HEX_RUN


def _mask_spans(text: str, spans: Sequence[Span], mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += text[cursor:start], mask
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
