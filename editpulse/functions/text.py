"""Column expressions that read the relay's text: cleaning, fields, repair.

Every function here returns a ``Column`` built from Spark built-ins, so it runs
inside whole-stage code generation and Catalyst can prune the fields a query
does not read.

Patterns are Java regular expressions. ``(?d)`` (UNIX_LINES) makes ``.`` stop
only at a line feed, as the feed's rules expect, instead of at every Unicode
line separator. ``\\s``, ``\\w`` and ``\\d`` are ASCII classes in Java.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# IRC formatting codes: bold 0x02, reset 0x0F, reverse 0x16, italic 0x1D,
# underline 0x1F, and colour 0x03 with up to two foreground digits and an
# optional comma with up to two background digits.
CLEAN_PATTERN = r"\x03\d{0,2}(?:,\d{0,2})?|[\x02\x0F\x16\x1D\x1F]"

# Field extractors over a cleaned line; each field is group 1 of the first match.
URL_PATTERN = r"(?d)(http\S*)\s"
TOPIC_PATTERN = r"(?d)\[\[(.*?)\]\]"
CHANNEL_PATTERN = r"(?d)#(\w+)\.wikipedia"
FLAGS_PATTERN = r"(?d)\]\]\s(.+)\shttp"
EDITOR_PATTERN = r"(?d)\*\s(.*?)\s\*"
DELTA_PATTERN = r"(?d)\s\(([+-]\d+)\)\s"
# The edit summary: what follows the editor's closing star and the size.
COMMENT_PATTERN = r"(?d)\*\s.*?\s\*\s(?:\([+-]\d+\)\s)?\s?(.*)\z"
# Summaries that undo earlier edits: a revert, rollback or undo, any case.
REVERT_PATTERN = r"(?i)(^|[^a-z])(revert|reverted|reverting|rv|rvv|undid|undo|rollback)([^a-z]|\z)"

# A relay log line that lost its 0x03 bytes but kept the colour digits:
#   H14[[07T14]]4 F10 02U 5* 03E 5* Z10C  ->  H[[T]] F U * E * S C
# where Z is either empty or "S " with S a signed size such as (+12).
REPAIR_PATTERN = (r"(?s)^(.*? :)14\[\[07(.*?)14\]\]4 (\S*)10 02(\S*) 5\* 03(.*?) 5\* "
                  r"(?:(\([+-][0-9]+\)) |)10(.*)\z")
REPAIR_REPLACEMENT = "$1[[$2]] $3 $4 * $5 * $6 $7"

# Edit flags as the feed writes them: unpatrolled, new page, minor, bot.
FLAG_LETTERS = {"!": "unpatrolled", "N": "new", "M": "minor", "B": "bot"}

LOG_EVENT_PREFIX = "Special:Log/"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keeps_message(line) -> Column:
    """True for lines holding a protocol message: they contain ``PRIV``.

    A case-sensitive substring test; null lines give null and so do not pass
    a filter. Catalyst pushes it into the Parquet scan as ``StringContains``.
    """
    return _col(line).contains("PRIV")


def clean_line(line) -> Column:
    """Delete IRC colour and style codes; a null line becomes ``''``."""
    return F.regexp_replace(F.coalesce(_col(line), F.lit("")), CLEAN_PATTERN, "")


REVERTED_EDITOR_PATTERN = r"(?:Reverted |Undid )[^\[]*by \[\[Special:Contributions/([^\[\]|]+)[|\]]"


def _extract(clean: Column, pattern: str) -> Column:
    return F.regexp_extract(clean, pattern, 1)


def url_of(clean) -> Column:
    return _extract(_col(clean), URL_PATTERN)


def topic_of(clean) -> Column:
    return _extract(_col(clean), TOPIC_PATTERN)


def channel_of(clean) -> Column:
    return _extract(_col(clean), CHANNEL_PATTERN)


def flags_of(clean) -> Column:
    return _extract(_col(clean), FLAGS_PATTERN)


def editor_of(clean) -> Column:
    return _extract(_col(clean), EDITOR_PATTERN)


def delta_of(clean) -> Column:
    """Signed size change; 0 when absent or beyond 64 bits."""
    digits = _extract(_col(clean), DELTA_PATTERN)
    return F.coalesce(digits.try_cast("bigint"), F.lit(0).cast("bigint"))


def comment_of(clean) -> Column:
    """The edit summary written by the editor (empty when there is none)."""
    return _extract(_col(clean), COMMENT_PATTERN)


def reverted_editor_of(clean) -> Column:
    """The account whose edit a revert or undo summary names, else ``''``."""
    return _extract(_col(clean), REVERTED_EDITOR_PATTERN)


def is_revert(comment) -> Column:
    return _col(comment).rlike(REVERT_PATTERN)


def edit_fields(clean) -> list[Column]:
    """The six edit fields of a cleaned line, named as in the edits table."""
    c = _col(clean)
    return [url_of(c).alias("url"), topic_of(c).alias("topic"),
            channel_of(c).alias("channel"), flags_of(c).alias("flags"),
            editor_of(c).alias("editor"), delta_of(c).alias("delta")]


def repair_line(line) -> Column:
    """Restore a stripped log line so that it parses like a live one.

    One trailing carriage return is dropped from every line; lines that do
    not have the stripped edit form are otherwise left as they are.
    """
    no_cr = F.regexp_replace(_col(line), r"\r\z", "")
    return F.regexp_replace(no_cr, REPAIR_PATTERN, REPAIR_REPLACEMENT)


def flag_set(flags) -> Column:
    """The flag letters: the characters of ``flags`` before its first space.

    Flags that overran into the URL and comment keep only their leading part.
    """
    return F.substring_index(_col(flags), " ", 1)


def has_flag(flags, letter: str) -> Column:
    return F.instr(flag_set(flags), letter) > 0


def tokens(text) -> Column:
    """Split at every single space U+0020; empty tokens are kept."""
    return F.split(_col(text), " ", -1)


def is_special(topic) -> Column:
    """Whether a title names a special page, which is not an article or talk page."""
    return _col(topic).startswith("Special:")


def is_log_event(topic) -> Column:
    return _col(topic).startswith(LOG_EVENT_PREFIX)


# Unregistered editors: IPv4 (four numbers 0-255), IPv6 (hex digits and
# colons, at least two colons) or a temporary account ('~' then a digit).
_IPV4_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
IPV4_PATTERN = rf"^{_IPV4_OCTET}\.{_IPV4_OCTET}\.{_IPV4_OCTET}\.{_IPV4_OCTET}\z"
IPV6_CHARS_PATTERN = r"^[0-9A-Fa-f:]+\z"
TEMP_ACCOUNT_PATTERN = r"^~[0-9]"


def is_anonymous(editor) -> Column:
    e = _col(editor)
    colons = F.length(e) - F.length(F.replace(e, F.lit(":"), F.lit("")))
    ipv6 = e.rlike(IPV6_CHARS_PATTERN) & (colons >= 2)
    return e.rlike(IPV4_PATTERN) | ipv6 | e.rlike(TEMP_ACCOUNT_PATTERN)
