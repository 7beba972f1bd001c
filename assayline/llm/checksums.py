"""Validate checksums embedded in credential formats to distinguish real tokens from false positives."""

from __future__ import annotations

import hashlib
import string
import zlib

# Encoding alphabets and the Bech32 checksum generator (BIP 173).
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def has_crc32_suffix(token: str) -> bool:
    """Return whether the last six characters are the base62 CRC-32 of the payload after the first underscore."""
    body = token.partition("_")[2]
    return _decode_base_n(body[-6:], BASE62) == zlib.crc32(body[:-6].encode())


def is_base58check(token: str) -> bool:
    """Return whether the last four decoded bytes match the first four bytes of the payload's double SHA-256."""
    number = _decode_base_n(token, BASE58)
    leading_zeros = len(token) - len(token.lstrip(BASE58[0]))
    decoded = number.to_bytes(leading_zeros + (number.bit_length() + 7) // 8, "big")
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def is_bech32(token: str) -> bool:
    """Return whether the prefix and the data after the last ``1`` satisfy the Bech32 checksum."""
    prefix, _, data = token.lower().rpartition("1")
    values = [
        *(ord(c) >> 5 for c in prefix),
        0,
        *(ord(c) & 31 for c in prefix),
        *map(BECH32.index, data),
    ]
    remainder = 1
    for value in values:
        overflow = remainder >> 25
        remainder = (remainder & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(_BECH32_GENERATOR):
            remainder ^= term * (overflow >> bit & 1)
    return remainder == 1


def _decode_base_n(digits: str, alphabet: str) -> int:
    return sum(
        alphabet.index(digit) * len(alphabet) ** power
        for power, digit in enumerate(reversed(digits))
    )
