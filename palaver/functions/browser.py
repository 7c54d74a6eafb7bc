"""Browser label and support level from a raw User-Agent header, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from palaver.functions.columns import col

# Browser names tried in this order on the lower-cased header; the first that is
# followed by a version wins.
KNOWN_BROWSERS = ["opera", "msie", "chrome", "safari", "firefox", "netscape", "mozilla"]

# Oldest version of each browser the chat window supports (chrome: every version).
MIN_VERSIONS = {"opera": 8.02, "safari": 125.0, "msie": 5.5, "netscape": 7.1,
                "mozilla": 1.4, "firefox": 1.0}

# Digits with up to three more dotted parts.
VERSION = r"([0-9]+(?:[.][0-9]+){0,3})"


def _version_after(header: Column, word: str) -> Column:
    """The version that follows ``word`` (and perhaps a blank or slash); empty when there is none."""
    return F.regexp_extract(header, word + r"[\s/]?" + VERSION, 1)


def _detected(ua) -> tuple[Column, Column]:
    """The lower-cased header, and the first known browser in it as {name, version} (NULL if none)."""
    header = F.lower(F.coalesce(col(ua), F.lit("")))
    found = F.array(*[F.struct(F.lit(name).alias("name"), _version_after(header, name).alias("version"))
                      for name in KNOWN_BROWSERS])
    return header, F.get(F.filter(found, lambda b: b["version"] != ""), F.lit(0))


def browser_label(ua) -> Column:
    """'Name version' of the first known browser with a version; Safari reports its
    'version/' (else '1 or 2 (build N)') and mobile Safari becomes 'iPhone V (safari VER)'.
    An unknown header is returned lower-cased."""
    header, browser = _detected(ua)
    named, mobile = _version_after(header, "version"), _version_after(header, "mobile")
    safari = F.when(named != "", named).otherwise(F.concat(F.lit("1 or 2 (build "), browser["version"], F.lit(")")))
    return (F.when(browser.isNull(), header)
             .when(browser["name"] != "safari", F.concat_ws(" ", F.initcap(browser["name"]), browser["version"]))
             .when(mobile != "", F.concat(F.lit("iPhone "), mobile, F.lit(" (safari "), safari, F.lit(")")))
             .otherwise(F.concat(F.lit("Safari "), safari)))


def browser_level(ua) -> Column:
    """'old' when the detected browser is older than the chat window supports, else 'ajaxed'."""
    header, browser = _detected(ua)
    least = F.create_map(*[F.lit(x) for pair in MIN_VERSIONS.items() for x in pair])
    version = F.regexp_extract(browser["version"], r"^[0-9]+([.][0-9]+)?", 0).cast("double")
    old = (version < least[browser["name"]]) | ((browser["name"] == "msie") & header.contains("powerpc"))
    return F.when(old, F.lit("old")).otherwise(F.lit("ajaxed"))
