"""The tokeniser every word statistic counts with.

A line is cut at every single space (U+0020); runs of spaces give empty
pieces and a tab does not cut. Each piece is lower-cased and its token is the
longest leading run of a-z and the apostrophe. Pieces whose token is empty are
dropped, so a piece starting with any other character (a curly quote, an
underscore, a digit, an accented letter) gives no token at all, and
'well-known' gives 'well'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PREFIX = r"^[a-z']+"
LINE_BREAK = r"\r\n|\r|\n"


def line_pieces(value: str | Column) -> Column:
    """Array of the pieces of a line cut at every single space."""
    v = F.col(value) if isinstance(value, str) else value
    return F.split(v, " ", -1)


def piece_token(piece: str | Column) -> Column:
    """Token of one piece: longest leading run of [a-z'] after lower-casing ('' if none)."""
    p = F.col(piece) if isinstance(piece, str) else piece
    return F.regexp_extract(F.lower(p), TOKEN_PREFIX, 0)


def split_lines(text: str | Column) -> Column:
    """Array of the lines of a multi-line text, cut at CR LF, CR or LF."""
    t = F.col(text) if isinstance(text, str) else text
    return F.split(t, LINE_BREAK, -1)


def first_char(token: str | Column) -> Column:
    t = F.col(token) if isinstance(token, str) else token
    return F.substring(t, 1, 1)
