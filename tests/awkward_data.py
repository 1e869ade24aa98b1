"""Generators for small raw tables that cover common query edge cases.

All data is synthetic, including the email addresses and malformed text. Values are drawn from short
lists, so ties, duplicates, nulls, hot keys and boundary values are all common.
"""

import random
from datetime import datetime, timedelta

# Includes strings that sort differently by UTF-16 code unit and by code point.
TEXTS = [None, "", " ", "a", "A", "a ", "é", "～", "\U0001f642", "1:a", "-"]

STATUSES = [
    "new",
    "in_progress",
    "in_progress",
    "on_hold",
    "completed",
    "rejected",
    "withdrawn",
    "Completed",
]

# Covers a Friday evening, a weekend, the New York DST gap, the backfill cutoffs and a leap day.
CREATION_TIMES = [
    datetime(2019, 10, 30, 12),
    datetime(2020, 2, 29, 8, 59, 59),
    datetime(2020, 3, 6, 17, 59, 59, 999_999),
    datetime(2020, 3, 6, 18),
    datetime(2020, 3, 8, 2, 30),
    datetime(2020, 6, 1),
    datetime(2020, 9, 29, 9),
    datetime(2020, 10, 1),
    datetime(2020, 11, 30, 17),
]

URLS = [
    None,
    "",
    "https://a.example",
    " HTTPS://A.Example /x",
    "http://b.example:8080/a b/é?q=1?2#f#g",
    "http://b.example:123456/",
    "http://b.example:/",
    "http://b.example:00080?#",
    "file:///etc",
    "://",
    "b.example/no-scheme",
    "b.example/?next=http://a.example",
    "http://name:word@a.example/",
    "https://a.example/two\nlines#end\n",
]

EVENT_GAPS = [
    *[
        timedelta(seconds=seconds)
        for seconds in (0, 0, 0.2, 0.9, 4, 10, 10, 10, 10, 700)
    ],
    *[
        timedelta(minutes=minutes, microseconds=micros)
        for minutes in (5, 30)
        for micros in (0, 1)
    ],
]

EVENT_NAMES = [
    *["page_ping"] * 8,
    *[
        "page_view",
        "link_click",
        "change_form",
        "change_form",
        "submit_form",
        "social_interaction",
    ],
    *["transaction", "transaction_item", "Page_View"],
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return (
        _generate_onboarding_tables(rng)
        | _generate_tracking_tables(rng)
        | _generate_other_tables(rng)
    )


def _rows(rng: random.Random, key: str, ids, **choices: list) -> list[dict]:
    return [
        {key: row_id, **{name: rng.choice(values) for name, values in choices.items()}}
        for row_id in ids
    ]


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Return ``rows`` in random order, with some duplicated and the first repeated many times to add skew."""
    all_rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 4)
    return rng.sample(all_rows, len(all_rows))


def _generate_onboarding_tables(rng: random.Random) -> dict[str, list[dict]]:
    timestamps = [
        ts + timedelta(hours=hours)
        for ts in CREATION_TIMES
        for hours in (0, 0, 1, 26, 72, -72)
    ]
    change_log = _rows(
        rng,
        "application_id",
        [0] * 200 + [rng.randrange(1, 150) for _ in range(400)],
        status=STATUSES,
        opportunity_id=[None, *range(25)],
        merchant_account_id=[None] * 20 + list(range(25)),
        merchant_name=TEXTS,
        line_of_business=TEXTS[:3],
        country=[
            None,
            "",
            "Avalon",
            "avalon",
            "AVA",
            "AVA ",
            "Öru",
            "ORU",
            "LONG",
            "\U0001f642\U0001f642",
        ],
        final_reviewer_id=[None, *range(5)],
        loaded_at=timestamps,
    )
    for change in change_log:
        created_at = CREATION_TIMES[change["application_id"] % len(CREATION_TIMES)]
        change["created_at"] = created_at + timedelta(hours=rng.choice([0, 0, 0, 0, 5]))
        delay_hours = rng.choice([None, 0, 0.01, 1, 15, 63, 72, 200, -3])
        change["modified_at"] = (
            None if delay_hours is None else created_at + timedelta(hours=delay_hours)
        )

    created_at_values = [None, datetime(1969, 12, 31, 16, 30), *timestamps]
    opportunities = _rows(
        rng,
        "opportunity_id",
        range(5, 40),
        created_at=created_at_values,
        sales_rep=TEXTS[:4],
        lead_source_bucket=TEXTS[:5],
    )
    merchants = _rows(
        rng,
        "merchant_account_id",
        range(20),
        merchant_name=TEXTS,
        merchant_created_at=created_at_values,
    )
    names_and_codes = [
        ("Avalon", "AVA"),
        ("Avalon", "AV2"),
        ("Öru", "ORU"),
        (None, "AVA"),
        ("Long", "LONG"),
        ("Blank", ""),
    ]
    countries = [
        {
            "country_key": -key,
            "country_iso_name": name,
            "country_iso3_code": code,
            "region": TEXTS[key],
        }
        for key, (name, code) in enumerate(
            [*names_and_codes, ("Smiles", "\U0001f642\U0001f642")]
        )
    ]
    users = _rows(rng, "user_id", range(4), user_name=TEXTS)
    for row in opportunities + merchants + countries + users:
        row["loaded_at"] = rng.choice(timestamps)
    return {
        "onboarding_applications": _with_duplicates(rng, change_log),
        "dim_opportunity": _with_duplicates(rng, opportunities),
        "dim_merchant": _with_duplicates(rng, merchants),
        "dim_country": countries,
        "dim_user": users,
    }


def _generate_tracking_tables(rng: random.Random) -> dict[str, list[dict]]:
    events = _rows(
        rng,
        "event_id",
        rng.sample(range(-1_000, 100_000), 3_000),
        event_name=EVENT_NAMES,
        visit_page_number=[None, 1, 1, 2, 3],
        user_id=[None] * 200 + ["", "d1", *[f"u{i}" for i in range(60)]],
        user_ipaddress=[None, *[f"192.0.2.{i}" for i in range(250)]],
        useragent=[
            None,
            "",
            "EXAMPLEBOT",
            *["Browser/1.0"] * 100,
            "examplebot",
            "360User-agent",
            "x\nBingPreview",
        ],
        dvce_type=[None, "mobile", "Mobile", "desktop"],
        os_timezone=[
            None,
            "",
            "America/New_York",
            "Asia/Kathmandu",
            "europe/london",
            "+02:00",
            "Etc/Unknown",
            "EST",
        ],
        page_urlhost=[None, "a.example", "a.example"],
        page_urlpath=[None, "", "/", "/", "/A", '/"\\'],
        referer_url=URLS,
        refr_medium=[None, "search", "internal", "unknown", "Unknown"],
        refr_source=TEXTS[:3],
        marketing_medium=[None] * 6 + ["", "cpc", " CPC", "É", "unattributed"],
        marketing_campaign=TEXTS[:5],
        scroll_y=[None, -80, 0, 300, 300, 300, 2**31 - 1],
        viewport_height=[None, None, 0, 800],
        doc_height=[None, None, -1, 0, 3_000],
        target_url=TEXTS[:4],
        form_id=TEXTS[:2],
        form_field=TEXTS[:4],
        social_network=TEXTS[3:5],
        social_action=[None, "like"],
        tr_total=[None, 10.5, -3.25, float("nan"), float("-inf")],
    )
    page_context = _assign_page_views(rng, events)
    channel_mapping = _rows(
        rng,
        "rule_id",
        rng.sample(range(100), 30),
        match_field=["marketing_medium", "referer_host", "referer_host", None],
        match_value=[None, "", "cpc ", "é", "A.EXAMPLE", "b.example"],
        channel=[None, "Paid", "Referral"],
    )
    return {
        "web_events": _with_duplicates(rng, events),
        "web_page_context": _with_duplicates(rng, page_context),
        "channel_mapping": channel_mapping,
    }


def _assign_page_views(rng: random.Random, events: list[dict]) -> list[dict]:
    """Assign devices and timestamps to ``events`` in place, and return their page context rows."""
    devices = ["shared"] * 40 + [None] * 8 + TEXTS[1:] + [f"d{i}" for i in range(60)]
    # Covers gaps of exactly 30 days, the backfill cutoffs, DST transitions and the Unix epoch.
    start_times = [
        datetime(2020, 9, 1),
        datetime(2020, 10, 1),
        datetime(2020, 10, 31),
        datetime(2020, 10, 31, 23, 59, 45),
    ]
    start_times += [
        datetime(2020, 11, 1, 5, 30),
        datetime(2020, 11, 23, 23, 30),
        datetime(2020, 3, 8, 2, 30),
    ]
    start_times += [datetime(1969, 12, 31, 23, 59, 44, 500_000)]
    page_context, remaining_events = [], 0
    for i, event in enumerate(events):
        if remaining_events == 0:
            remaining_events = rng.randrange(1, 10)
            device = rng.choice(devices)
            view_index = i
            event_time = rng.choice(start_times) + timedelta(
                minutes=30 * rng.randrange(6), microseconds=rng.randrange(2)
            )
            page_view_id = f"{rng.choice(TEXTS[1:])}{view_index}"
            event["event_name"] = rng.choice(["page_view"] * 9 + ["transaction"])
        arrival_time = event_time + timedelta(
            seconds=rng.choice([0, 1, 1, 1, 1, -5, 40 * 86_400])
        )
        event.update(derived_tstamp=event_time, collector_tstamp=arrival_time)
        event["domain_sessionid"] = rng.choice([None, f"s{view_index // 9}"])
        event["domain_userid"] = device if rng.random() < 0.95 else rng.choice(devices)
        for context_view_id in rng.choice(
            [
                *[[page_view_id]] * 12,
                [],
                [None],
                [page_view_id, None],
                [page_view_id, "other"],
            ]
        ):
            delay_seconds = rng.choice(
                [0, 0, 0, 0, 3_600, -3_600, 3_600.000001, 25 * 86_400]
            )
            context_time = arrival_time + timedelta(seconds=delay_seconds)
            page_context.append(
                {
                    "root_id": event["event_id"],
                    "page_view_id": context_view_id,
                    "root_tstamp": context_time,
                }
            )
        remaining_events = remaining_events - 1
        event_time = event_time + rng.choice(EVENT_GAPS)
    page_context.append(
        {
            "root_id": -5_000,
            "page_view_id": "orphan",
            "root_tstamp": datetime(2021, 5, 1),
        }
    )
    return page_context


def _generate_other_tables(rng: random.Random) -> dict[str, list[dict]]:
    emails = [
        None,
        "",
        " ",
        *[
            template.format(i)
            for i in range(15)
            for template in ("a{}@x.example", " A{}@X.example")
        ],
    ]
    reading_ids = [
        -(2**63),
        2**63 - 1,
        *range(-200, 200),
        *[2**40 * i for i in range(1, 300)],
    ]
    return {
        "sensor_events": _rows(
            rng,
            "reading_id",
            reading_ids,
            sensor_id=[0, 0, 0, *range(8)],
            event_type=[-3, 2, 2, 10, 12],
            value=[0.0],
        ),
        "crm_contacts": _rows(
            rng,
            "contact_id",
            range(200),
            email=emails,
            interest_ms=[None] * 20
            + [
                0,
                -1,
                1_600_000_000_123,
                2**63 - 1,
                -62_135_596_800_000,
                253_402_300_800_000,
            ],
            signup_date=[
                None,
                "",
                " 02/29/2020 ",
                "02/29/2021",
                "2/9/2020",
                "2020-02-09",
                "10/10/1582",
                "01/01/0000",
            ]
            + ["12/31/9999", "01/01/2020\n", "01/01/0001", "01/01/20201"],
            staff_count=[
                None,
                " ",
                "007",
                "+5",
                "-2147483648",
                "2147483648",
                "2.5",
                "1e3",
                "٣",
                "5\n",
                " 9 ",
                "-",
            ],
        ),
        "support_conversations": _rows(
            rng,
            "id",
            range(200),
            email=emails,
            created_at=CREATION_TIMES,
            subject=[
                *TEXTS,
                "NULL",
                "\\N",
                '"',
                '""',
                'a,"b"\\',
                "\\",
                "a\nb",
                "\n",
                "a\r\nb",
                "a\rb",
            ]
            + ["\r", "#", "\ta\t", "\U0001f642" * 200, "x" * 201],
        ),
        "conversation_tags": _rows(
            rng,
            "conversation_id",
            [rng.randrange(250) for _ in range(150)],
            tag=[
                None,
                "lookbooks-interest",
                "lookbooks-interest ",
                "Lookbooks-Interest",
            ],
        ),
        "public_holidays": _rows(
            rng,
            "country_key",
            [rng.randrange(-5, 2) for _ in range(250)],
            holiday_date=[
                None,
                *[
                    ts.date() + timedelta(days=days)
                    for ts in CREATION_TIMES
                    for days in range(5)
                ],
            ],
        ),
    }
