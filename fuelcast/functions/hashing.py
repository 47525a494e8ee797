"""Keyed hashing for fingerprints."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from fuelcast.functions import ColumnOrName, as_column

# Block size of SHA-256 and the two padding bytes of HMAC (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def hmac_sha256(text: ColumnOrName, key: str) -> Column:
    """Compute the HMAC-SHA-256 of a string's UTF-8 bytes as lower-case hex.

    The padded key is embedded in the query plan as a literal. It makes fingerprints specific to an
    installation, but is exposed to anyone who can read query plans or event logs.
    """
    key_block = key.encode()
    if len(key_block) > _BLOCK_BYTES:
        key_block = hashlib.sha256(key_block).digest()
    key_block = key_block.ljust(_BLOCK_BYTES, b"\0")

    def keyed_digest(pad: int, message: Column) -> Column:
        return F.sha2(
            F.concat(F.lit(bytearray(byte ^ pad for byte in key_block)), message), 256
        )

    inner_digest = keyed_digest(_INNER_PAD, as_column(text).cast("binary"))
    return keyed_digest(_OUTER_PAD, F.unhex(inner_digest))
