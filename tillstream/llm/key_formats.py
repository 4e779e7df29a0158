"""Structural validation of private keys and signed tokens.

Each validator takes decoded bytes and checks that they are well formed, including all nested
lengths. Public keys and certificates are not secrets, so they are rejected like random bytes.
"""

import json
import re
from typing import NamedTuple

# Map each DER tag used in key containers to a character, so layouts can be matched as strings.
_TAG_LETTERS = {
    0x02: "i",  # INTEGER
    0x03: "b",  # BIT STRING
    0x04: "o",  # OCTET STRING
    0x06: "d",  # OBJECT IDENTIFIER
    0x30: "s",  # SEQUENCE
    0x81: "1",  # optional field 1, implicit
    0xA0: "0",  # optional field 0
    0xA1: "1",  # optional field 1
}
_CONSTRUCTED, _DEEPEST = 0x20, 16

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Valid signature sizes, in bytes, for each JSON Web Signature algorithm.
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
} | {
    f"{family}{bits}": range(128, 2049)
    for family in ("RS", "PS")
    for bits in (256, 384, 512)
}


class Element(NamedTuple):
    tag: int
    content: bytes
    children: list["Element"]


def _parse_der_elements(data: bytes, depth: int = 0) -> list[Element]:
    """Recursively parse DER elements, which must consume `data` exactly."""
    elements, pos = [], 0
    while pos < len(data):
        tag, length = data[pos : pos + 2]
        pos += 2
        if length == 0x80 or depth > _DEEPEST:
            raise ValueError("not the distinguished encoding of a key")
        if length > 0x80:
            length, pos = (
                int.from_bytes(data[pos : pos + length - 0x80]),
                pos + length - 0x80,
            )
        content = data[pos : pos + length]
        pos = pos + length
        if pos > len(data):
            raise ValueError("an element is longer than what holds it")
        children = _parse_der_elements(content, depth + 1) if tag & _CONSTRUCTED else []
        elements.append(Element(tag, content, children))
    return elements


def _tag_signature(elements: list[Element]) -> str:
    return "".join(_TAG_LETTERS.get(element.tag, "?") for element in elements)


def _is_der_key(data: bytes) -> bool:
    (root,) = _parse_der_elements(data)
    fields = root.children
    layout = _tag_signature(root.children)
    if (
        layout == "so"
    ):  # encrypted PKCS #8; unlike a digest, its algorithm has parameters
        return (
            _tag_signature(fields[0].children) == "ds" and len(fields[1].content) >= 32
        )
    version = int.from_bytes(fields[0].content) if layout.startswith("i") else None
    if re.fullmatch("i{9}s?|i{6}", layout):  # RSA in PKCS #1, or DSA
        return version in (0, 1) and len(fields[1].content) >= 16
    if re.fullmatch("io0?1?", layout):  # SEC 1 elliptic curve key
        return version == 1 and len(fields[1].content) >= 16
    if re.fullmatch(
        "iso0?1?", layout
    ):  # PKCS #8, which wraps the key in another encoding
        has_algorithm_oid = _tag_signature(fields[1].children).startswith("d")
        return (
            version in (0, 1)
            and has_algorithm_oid
            and len(_parse_der_elements(fields[2].content)) == 1
        )
    if re.fullmatch("iss?", layout):  # PKCS #12 keystore
        return version == 3 and _tag_signature(fields[1].children) == "d0"
    return False


def _is_openssh_key(data: bytes) -> bool:
    """Check for a cipher, KDF, KDF options, key count of 1, public key and private section."""
    pos = len(_OPENSSH_MAGIC)
    for is_count in (False, False, False, True, False, False):
        value = int.from_bytes(data[pos : pos + 4])
        if is_count and value != 1:
            return False
        pos += 4 if is_count else 4 + value
    return pos == len(data) and value > 0 and value % 8 == 0


def _is_openpgp_key(data: bytes) -> bool:
    """Check that packets span `data` exactly, starting with a secret key of a known version."""
    pos, packets = 0, []
    while pos < len(data):
        header, first_octet, second_octet = data[pos : pos + 3]
        if header < 0x80:
            return False
        if header < 0xC0:
            tag = header >> 2 & 15
            length_size = 1 << (header & 3)
            length = int.from_bytes(data[pos + 1 : pos + 1 + length_size])
        elif first_octet < 192:
            tag = header & 63
            length_size = 1
            length = first_octet
        elif first_octet < 255:
            tag = header & 63
            length_size = 2
            length = (first_octet - 192) * 256 + second_octet + 192
        else:
            tag = header & 63
            length_size = 5
            length = int.from_bytes(data[pos + 2 : pos + 6])
        packets.append((tag, data[pos + 1 + length_size : pos + 2 + length_size]))
        pos += 1 + length_size + length
    return pos == len(data) and packets[0] in [
        (5, bytes([version])) for version in (3, 4, 5, 6)
    ]


def is_private_key(data: bytes) -> bool:
    """Return whether `data` is exactly one private key in DER, OpenSSH or OpenPGP format."""
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return _is_openssh_key(data)
        return bool(data) and (
            _is_der_key(data) if data[0] == 0x30 else _is_openpgp_key(data)
        )
    except ValueError:
        return False


def is_signed_jwt(header: bytes, signature: bytes) -> bool:
    """Return whether the header is a JSON object whose algorithm matches the signature length."""
    try:
        return len(signature) in _SIGNATURE_BYTES[json.loads(header.decode())["alg"]]
    except (ValueError, KeyError, TypeError, RecursionError):
        return False
