"""The statistic key of a sale: lower(trim(year) + "_" + trim(make)).

Trimming removes every leading and trailing character with code point U+0000 to U+0020 (space,
tab, newline, carriage return and the other control characters), and keeps inner characters and
U+00A0. A missing part becomes the text "null", as string concatenation does, so no sale is ever
dropped for its key. The separator is not escaped: ("2021_rally", "Sport") and
("2021", "Rally_Sport") share one key, so grouping must use the key string itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters a key part is trimmed of: code points U+0000 through U+0020.
TRIMMED_CHARS = "".join(chr(c) for c in range(0x21))

# Text that stands in for a missing key part.
NULL_PART = "null"

# Separator between the year and the make inside a key.
KEY_SEPARATOR = "_"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_part(c: Column | str) -> Column:
    """Trim a raw year or make and turn a missing value into the text 'null'."""
    return F.coalesce(F.btrim(_col(c), F.lit(TRIMMED_CHARS)), F.lit(NULL_PART))


def sale_key(year: Column | str = "year", make: Column | str = "make") -> Column:
    """The statistic key of a (year, make) pair, as typed by a producer or a caller."""
    return F.lower(F.concat(key_part(year), F.lit(KEY_SEPARATOR), key_part(make)))


def sale_pair(year: Column | str = "year", make: Column | str = "make") -> Column:
    """The normalized (year, make) pair before joining: what a key is meant to stand for."""
    return F.struct(
        F.lower(key_part(year)).alias("year"), F.lower(key_part(make)).alias("make")
    )
