"""Text expressions: line filters, tokens for lexicon scoring, and visible text of HTML.

Everything is a Spark built-in except two small Arrow-batched helpers that Spark SQL has no
function for: Unicode NFC composition and HTML entity decoding. The first is fed only the rows
that need it (other rows pass a null through Arrow), the second only the references themselves, so most text never leaves the JVM.
"""

from __future__ import annotations

import html
import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# A token is a maximal run of Unicode letters or decimal digits.
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"

# NFC can change only text with a character from U+0300 on.
_MAY_CHANGE = r"[^\x{0}-\x{2FF}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


@pandas_udf(T.StringType())
def _nfc_batch(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else None)


def nfc(text) -> Column:
    """Unicode NFC form; text below U+0300 is already NFC and skips Python."""
    c = _col(text)
    return F.coalesce(_nfc_batch(F.when(c.rlike(_MAY_CHANGE), c)), c)


def tokens(text) -> Column:
    """Tokens of a line: NFC-normalised, lower-cased, maximal letter/digit runs, in order."""
    return F.regexp_extract_all(F.lower(nfc(text)), F.lit(TOKEN_PATTERN), 0)


def keep_line(text, longer_than: int, blocked) -> Column:
    """Length in code points above ``longer_than`` and none of ``blocked`` as a case-sensitive
    substring of the stored code points (no trimming or normalisation)."""
    c = _col(text)
    cond = F.length(c) > longer_than
    for b in blocked:
        cond = cond & ~F.contains(c, F.lit(b))
    return cond


# --- HTML -------------------------------------------------------------------------------

# Comments and script/style elements with their content, whichever starts first; an element
# or comment left open runs to the end of the page.
_HIDDEN = (
    r"(?is)<!--.*?(?:-->|$)"
    r"|<script\b[^>]*>.*?(?:</script\s*>|$)"
    r"|<style\b[^>]*>.*?(?:</style\s*>|$)"
)
# Start/end tags (quoted attribute values may hold '>'), declarations and processing instructions.
# A quote opens a value only after '='. Possessive quantifiers keep long tags off the stack.
_TAG = r"""(?s)</?[A-Za-z][^\s/>]*+(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>|<![^>]*+>|<\?[^>]*+>"""


# What HTML takes for a character reference: a number, or up to 32 characters of a name.
_REFERENCE = r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[^\t\n\f <&#;]{1,32};?)"
_BLANK = re.compile(r"&(nbsp|#160|#[xX]0*[aA]0);")


@pandas_udf(T.MapType(T.StringType(), T.StringType()))
def _unescape_batch(s: pd.Series) -> pd.Series:
    return s.map(lambda refs: None if refs is None else {r: " " if _BLANK.fullmatch(r) else html.unescape(r) for r in refs})


def unescape_entities(text) -> Column:
    """Decode HTML character references (named, decimal and hexadecimal); '&nbsp;' becomes a
    plain space. Only a text's different references go to Python, never their repeats or the text around
    them, so pages don't pile up there. ``text`` should be a stored or selected column, as it is read several times."""
    c = _col(text)
    found = F.regexp_extract_all(c, F.lit(_REFERENCE), 0)
    decoded = _unescape_batch(F.when(F.contains(c, F.lit("&")), F.array_distinct(found)))
    # One struct holds what Python returned, as functions of array elements can't call it themselves.
    parts = F.array(F.struct(decoded.alias("decoded"), F.split(c, _REFERENCE).alias("between"), found.alias("found")))
    joined = F.transform(parts, lambda of: F.array_join(F.zip_with(
        of["between"], of["found"], lambda text, ref: F.concat(text, F.coalesce(F.element_at(of["decoded"], ref), F.lit("")))), ""))
    return F.when(F.contains(c, F.lit("&")), joined[0]).otherwise(c)


def without_markup(html_col) -> Column:
    """Page text with script/style elements and comments deleted and every tag turned into a line
    break; entities stay as they are."""
    return F.regexp_replace(F.regexp_replace(_col(html_col), _HIDDEN, ""), _TAG, "\n")


def visible_lines(html_col) -> Column:
    """Array of a page's visible lines; see ``decoded_lines``."""
    return decoded_lines(without_markup(html_col))


def decoded_lines(text) -> Column:
    """Array of the lines of a page ``without_markup``: entities decoded, split at line breaks, spaces
    and tabs trimmed at both ends, empty lines dropped, page order kept."""
    parts = F.split(unescape_entities(text), r"\r\n|\r|\n")
    trimmed = F.transform(parts, lambda s: F.regexp_replace(s, r"^[ \t]+|[ \t]+$", ""))
    return F.filter(trimmed, lambda s: s != "")
