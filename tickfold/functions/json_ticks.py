"""Tick messages as JSON text: strict decoding and encoding, all JVM-side.

Two message forms carry one tick each:

- an array of four elements ``[time, "ticker", volume, price]``;
- a single-member envelope ``{"<row>": ["time", "ticker", "volume", "price"]}``.

Spark's JSON readers stop at the end of the first value and ignore what
follows, so a valid array followed by junk would slip through.  The whole text
is therefore matched against the grammar of both forms first; ``from_json`` is
used only to unescape string elements.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON pieces, as Java regular expressions.
_WS = r"[ \t\n\r]*"
# Possessive repeats: long strings need no backtracking stack.
_STRING = r'"[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*+)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_ELEMENT = f"{_WS}({_STRING}|{_NUMBER}){_WS}"
_ARRAY = rf"\[{_ELEMENT},{_ELEMENT},{_ELEMENT},{_ELEMENT}\]"

# Both forms in one pattern: an optional envelope head, the array, an
# optional envelope tail.  Whether head and tail pair up is checked apart.
EITHER_FORM = rf"\A{_WS}(\{{{_WS}{_STRING}{_WS}:{_WS})?{_ARRAY}({_WS}\}})?{_WS}\z"

_DIGITS = r"\A(?:0|[1-9][0-9]*)\z"
_DECIMAL = rf"\A{_NUMBER}\z"


def parse_message(value: Column) -> Column:
    """The message's four element texts as written, or null when it is no tick message.

    One regular expression covers both forms; the envelope's opening and
    closing braces must come together.
    """
    head = F.regexp_extract(value, EITHER_FORM, 1)
    tail = F.regexp_extract(value, EITHER_FORM, 6)
    elements = F.array(*[F.regexp_extract(value, EITHER_FORM, i) for i in range(2, 6)])
    matched = F.coalesce(value.rlike(EITHER_FORM), F.lit(False)) & ((head == "") == (tail == ""))
    return F.when(matched, elements)


def element_text(raw: Column) -> Column:
    """Numbers as written; strings unquoted, and unescaped when they hold escapes."""
    unescaped = F.from_json(F.concat(F.lit("["), raw, F.lit("]")), "array<string>")[0]
    unquoted = F.substring(raw, 2, F.greatest(F.length(raw) - 2, F.lit(0)))
    return (
        F.when(~raw.startswith('"'), raw)
        .when(raw.contains("\\"), unescaped)
        .otherwise(unquoted)
    )


def is_string(raw: Column) -> Column:
    return raw.startswith('"')


def is_digits(text: Column) -> Column:
    return F.coalesce(text.rlike(_DIGITS), F.lit(False))


def decimal_text(text: Column) -> Column:
    """A JSON number as a decimal, else null.

    Twenty decimals are kept as written.  If more follow that are not all zero, a 1
    stands for them, so that later rounding never takes the number for a tie.  With an
    exponent the decimals may move to the front, so such numbers stay whole.
    """
    short = F.regexp_replace(text, r"(\.[0-9]{20})[0-9]*[1-9][0-9]*", "$11")
    short = F.when(text.rlike("[eE]"), text).otherwise(short)
    return F.when(text.rlike(_DECIMAL), short.try_cast("decimal(38,24)"))


def json_string(text: Column) -> Column:
    """``text`` as a JSON string literal, escaped as JSON requires."""
    quoted = F.to_json(F.array(text))
    return F.substring(quoted, F.lit(2), F.length(quoted) - 2)
