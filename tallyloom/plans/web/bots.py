"""Bot detection based on the user agent.

A few user agents account for most traffic, so their match results are computed once and memoized.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import is_true
from tallyloom.functions.text import contains_any
from tallyloom.operators.memo import with_memoized
from tallyloom.plans.web.events import deduplicate_events

# Case-sensitive substrings that identify a bot user agent.
BOT_MARKERS = (
    "bot",
    "crawl",
    "slurp",
    "spider",
    "archiv",
    "spinn",
    "sniff",
    "seo",
    "audit",
    "survey",
    "pingdom",
    "worm",
    "capture",
    "browsershots",
    "screenshots",
    "analyz",
    "index",
    "thumb",
    "check",
    "facebook",
    "PingdomBot",
    "PhantomJS",
    "YandexBot",
    "Twitterbot",
    "a_archiver",
    "facebookexternalhit",
    "Bingbot",
    "BingPreview",
    "Googlebot",
    "Baiduspider",
    "360Spider",
    "360User-agent",
    "semalt",
)

# Regular expression equivalent of BOT_MARKERS.
BOT_PATTERN = (
    "bot|crawl|slurp|spider|archiv|spinn|sniff|seo|audit|survey|pingdom|worm|capture|(browser|screen)shots|"
    "analyz|index|thumb|check|facebook|(Pingdom|Yandex)Bot|PhantomJS|BingPreview|360(Spider|User-agent)|semalt"
)


def with_bot_flag(events: DataFrame, markers: Sequence[str] = BOT_MARKERS) -> DataFrame:
    """Add an ``is_bot`` column indicating whether the user agent contains any of ``markers``."""
    return with_memoized(
        events, "is_bot", contains_any("useragent", markers), of="useragent"
    )


def flag_bots(events: DataFrame, markers: Sequence[str] = BOT_MARKERS) -> DataFrame:
    """Return one row per event with its user agent and ``is_bot`` flag."""
    return deduplicate_events(with_bot_flag(events, markers), "useragent", "is_bot")


def drop_bots(events: DataFrame, pattern: str = BOT_PATTERN) -> DataFrame:
    """Drop rows whose user agent contains a match for ``pattern``. Rows with a null user agent are kept."""
    flagged_events = with_memoized(
        events, "_is_bot", F.col("useragent").rlike(pattern), of="useragent"
    )
    return flagged_events.filter(~is_true(F.col("_is_bot"))).drop("_is_bot")
