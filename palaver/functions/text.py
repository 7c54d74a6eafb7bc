"""Text expressions: previews, escaping, durations and time-of-day labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from palaver.functions.columns import col

# Runs of carriage returns, line feeds and tabs collapse to one blank in one-line previews.
LINE_BREAKS = r"[\r\n\t]+"

# Characters the chat window replaces with HTML entities, with their entities.
HTML_ENTITIES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"),
                 ("'", "&#x27;"), ("`", "&#x60;")]

# Web addresses that become links: everything from the scheme up to a blank or a tag.
URL_PATTERN = r"\b(?:http|https|ftp)://[^\s<>]+"

# Emphasis in system messages: these tags, and a class on the first, survive escaping.
EMPHASIS = ["span", "strong"]


def one_line(c) -> Column:
    return F.regexp_replace(col(c), LINE_BREAKS, " ")


def preview(c, width: int = 30) -> Column:
    """One-line text cut to ``width`` characters, with '...' appended when cut."""
    flat = one_line(c)
    return F.when(F.char_length(flat) > width,
                  F.concat(F.substring(flat, 1, width), F.lit("..."))).otherwise(flat)


def like_pattern(term: str) -> str:
    """A LIKE pattern that finds ``term`` anywhere; '%' and '_' in it stay wildcards.

    Backslashes are doubled so they match themselves instead of escaping.
    """
    return "%" + term.replace("\\", "\\\\") + "%"


def html_escape(c) -> Column:
    out = col(c)
    for char, entity in HTML_ENTITIES:  # '&' first, so entities are not escaped twice
        out = F.replace(out, F.lit(char), F.lit(entity))
    return out


def allow_tags(c) -> Column:
    """Give escaped text its emphasis back, tag by tag."""
    out = F.regexp_replace(col(c), f"&lt;{EMPHASIS[0]} class=&quot;([A-Za-z0-9_ -]*)&quot;&gt;",
                           f'<{EMPHASIS[0]} class="$1">')
    for tag in EMPHASIS:
        for mark in (tag, "/" + tag):
            out = F.replace(out, F.lit(f"&lt;{mark}&gt;"), F.lit(f"<{mark}>"))
    return out


def clock(seconds) -> Column:
    """Duration as MM:SS below one hour, else HH:MM:SS with hours never truncated."""
    d = F.greatest(col(seconds), F.lit(0))
    h, m, s = F.floor(d / 3600), F.floor(F.pmod(d, F.lit(3600)) / 60), F.pmod(d, F.lit(60))
    return F.when(h == 0, F.format_string("%02d:%02d", m.cast("long"), s.cast("long"))).otherwise(
        F.format_string("%02d:%02d:%02d", h.cast("long"), m.cast("long"), s.cast("long")))


def time_of_day(t, tz: str = "UTC") -> Column:
    """HH:mm:ss of Unix seconds in time zone ``tz``, whatever the session's time zone.

    The zone's offset at that instant is read as a number of seconds, and the clock time
    is computed from the shifted seconds.
    """
    secs = col(t)
    if tz.upper() not in ("UTC", "Z", "GMT"):
        secs = F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(secs), tz))
    day = F.pmod(secs, F.lit(86400))
    return F.format_string("%02d:%02d:%02d", F.floor(day / 3600).cast("long"),
                           F.floor(F.pmod(day, F.lit(3600)) / 60).cast("long"), F.pmod(day, F.lit(60)).cast("long"))
