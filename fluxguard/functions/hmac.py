"""HMAC-SHA256 (RFC 2104) from built-in expressions, with no UDF.

The key-dependent part, the inner and outer pads, is computed once per device
on the (small) secrets table; each reading then costs two ``sha2`` calls over
binary concatenations, which stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 64
INNER_PAD_BYTE = 0x36
OUTER_PAD_BYTE = 0x5C


def _block_key(key: Column) -> Column:
    """Keys longer than the block are hashed first; the result is hex of the block key."""
    hashed = F.unhex(F.sha2(key, 256))
    block = F.when(F.octet_length(key) > BLOCK_BYTES, hashed).otherwise(key)
    return F.rpad(F.hex(block), 2 * BLOCK_BYTES, "0")


def _xor_pad(block_hex: Column, pad_byte: int) -> Column:
    """XOR every byte of a 64-byte key (given as hex) with ``pad_byte``; returns binary."""
    xored = F.transform(
        F.sequence(F.lit(0), F.lit(BLOCK_BYTES - 1)),
        lambda i: F.lpad(
            F.hex(F.conv(F.substring(block_hex, i * 2 + 1, 2), 16, 10).cast("int").bitwiseXOR(F.lit(pad_byte))),
            2, "0"),
    )
    return F.unhex(F.array_join(xored, ""))


def hmac_pads(key: Column) -> tuple[Column, Column]:
    """(inner pad, outer pad) for a binary key. The pads are as sensitive as the key."""
    block_hex = _block_key(key)
    return _xor_pad(block_hex, INNER_PAD_BYTE), _xor_pad(block_hex, OUTER_PAD_BYTE)


def hmac_sha256_hex(inner_pad: Column, outer_pad: Column, message: Column) -> Column:
    """Lower-case hex HMAC-SHA256 of a binary message, given precomputed pads."""
    inner = F.unhex(F.sha2(F.concat(inner_pad, message), 256))
    return F.sha2(F.concat(outer_pad, inner), 256)


def hmac_sha256_hex_with_key(key: Column, message: Column) -> Column:
    """Convenience form that derives the pads inline (for small inputs and tests)."""
    inner_pad, outer_pad = hmac_pads(key)
    return hmac_sha256_hex(inner_pad, outer_pad, message)
