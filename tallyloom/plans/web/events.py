"""Event names, column names and helpers shared by all web models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnLike

DEVICE_ID = "domain_userid"
ATTRIBUTED_USER_ID = "attributed_user_id"
PAGE_COLUMNS = ("page_urlhost", "page_urlpath")

# Event names emitted by the tracker.
PAGE_VIEW = "page_view"
PAGE_PING = "page_ping"
LINK_CLICK = "link_click"
CHANGE_FORM = "change_form"
SUBMIT_FORM = "submit_form"
SOCIAL_INTERACTION = "social_interaction"
TRANSACTION = "transaction"
TRANSACTION_ITEM = "transaction_item"

INTERACTION_EVENTS = (LINK_CLICK, CHANGE_FORM, SUBMIT_FORM, SOCIAL_INTERACTION)
KNOWN_EVENTS = (
    PAGE_VIEW,
    PAGE_PING,
    *INTERACTION_EVENTS,
    TRANSACTION,
    TRANSACTION_ITEM,
)

MARKETING_COLUMNS = (
    "marketing_medium",
    "marketing_source",
    "marketing_term",
    "marketing_content",
    "marketing_campaign",
    "marketing_click_id",
    "marketing_network",
)

# Traffic source columns shared by the page view, session and user models.
ACQUISITION_COLUMNS = (
    "referer_url",
    "referer_medium",
    "referer_source",
    "referer_term",
    *MARKETING_COLUMNS,
)


def has_event_name(*names: str) -> Column:
    """Return whether ``event_name`` exactly matches any of ``names``."""
    return F.col("event_name").isin(*names)


def has_device() -> Column:
    """Return whether a row has a device (cookie) ID. Rows without one must not be treated as a single visitor."""
    return F.col(DEVICE_ID).isNotNull()


def deduplicate_events(events: DataFrame, *columns: ColumnLike) -> DataFrame:
    """Select ``event_id`` and ``columns`` and deduplicate. Rows that share an ID are assumed to be identical."""
    return events.select("event_id", *columns).distinct()


def referer_medium() -> Column:
    """Return the tracker's referrer medium, mapping null to ``direct`` and ``unknown`` to ``other``."""
    medium = F.coalesce("refr_medium", F.lit("direct"))
    return F.when(medium == "unknown", "other").otherwise(medium)


def is_landing() -> Column:
    """Return whether an event is a landing, i.e. a page view without an internal referrer."""
    return has_event_name(PAGE_VIEW) & ~F.col("refr_medium").eqNullSafe("internal")


def landing_channel() -> Column:
    """Return the landing's marketing medium, falling back to the referrer medium when null."""
    return F.coalesce("marketing_medium", referer_medium())
