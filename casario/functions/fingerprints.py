"""Compact fingerprints for comparing long strings for equality."""

from pyspark.sql import Column
from pyspark.sql.functions import octet_length, sha2, unhex, when

_DIGEST_BYTES = 32


def fingerprint(text: Column) -> Column:
    """Return an equality key of at most 32 bytes: the raw bytes if short, else the SHA-256 digest.

    Comparing fingerprints avoids shuffling full descriptions and file contents.
    """
    is_short = octet_length(text) < _DIGEST_BYTES
    return when(is_short, text.cast("binary")).otherwise(unhex(sha2(text, 256)))
