"""Binary id encoding that reduces shuffle size, as the default codec can't compress hex strings.

The encoding is one-to-one, so packed ids join and group exactly like the original strings.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    octet_length,
    substring,
    unhex,
    when,
)

from tallyhouse.functions.numbers import as_column

# The last byte of a packed id is a tag that identifies its encoding.
_DIGIT_PAIRS = b"\x00"
_PLAIN_TEXT = b"\x01"


def pack_id(text: Column | str) -> Column:
    """Encode an id as binary, halving the size of even-length lowercase hex. Preserves nulls."""
    text = as_column(text)
    is_hex = (octet_length(text) % 2 == 0) & text.rlike(r"\A[0-9a-f]*\z")
    plain = concat(text.cast("binary"), lit(_PLAIN_TEXT))
    return when(is_hex, concat(unhex(text), lit(_DIGIT_PAIRS))).otherwise(plain)


def unpack_id(packed: Column | str) -> Column:
    """Decode the output of `pack_id` back to the original string."""
    packed = as_column(packed)
    payload = substring(packed, 1, length(packed) - 1)
    is_hex = substring(packed, -1, 1) == lit(_DIGIT_PAIRS)
    return when(is_hex, lower(F.hex(payload))).otherwise(payload.cast("string"))
