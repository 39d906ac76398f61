"""Text expressions: Unicode trimming, digit extraction, URL form encoding, name normal forms."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed, carriage return,
# space, next line, no-break space, ogham space, the en quad .. hair space block, line and
# paragraph separators, narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE_CLASS = (
    r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_EDGE_WS = rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode white space (Spark's trim removes spaces only).

    The regular expression only runs when the first or last character is white space, which
    few values have; the check itself looks at two one-character substrings.
    """
    text = _col(c)
    edge = F.substring(text, 1, 1).rlike(WHITE_SPACE_CLASS) | F.substring(text, -1, 1).rlike(WHITE_SPACE_CLASS)
    return F.when(edge, F.regexp_replace(text, _EDGE_WS, "")).otherwise(text)


def ascii_digits_long(c) -> Column:
    """Join every ASCII digit of the text into a 64-bit integer; no digit or overflow gives NULL."""
    return F.regexp_replace(_col(c), "[^0-9]", "").try_cast("bigint")


def form_encode(c) -> Column:
    """HTML-form encode a text: UTF-8 bytes, unreserved ``A-Za-z0-9_.-~`` kept, space as '+'.

    Spark's ``url_encode`` follows Java's URLEncoder, which keeps '*' and escapes '~'; both are
    turned around so the result follows the form-encoding rule.
    """
    encoded = F.url_encode(_col(c))
    return F.replace(F.replace(encoded, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


@F.pandas_udf(T.StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def nfc(c) -> Column:
    """Unicode NFC form (Spark has no built-in normaliser; an Arrow-batched pandas UDF)."""
    return _nfc(_col(c))


def name_normal_form(c) -> Column:
    """Normal form used to compare hotel names: NFC, lower case, white-space runs as one space, trimmed."""
    lowered = F.lower(nfc(c))
    collapsed = F.regexp_replace(lowered, rf"{WHITE_SPACE_CLASS}+", " ")
    return strip_ws(collapsed)


def _register() -> None:
    from starmart.functions._ship import ship_by_value

    ship_by_value(__name__)


_register()
