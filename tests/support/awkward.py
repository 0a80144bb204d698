"""Synthetic CRM tables covering the edge cases that their schemas allow.

Values have low cardinality, so ties and duplicates are common. Every column except the id contains
some nulls, timestamps fall on or near the jobs' cutoffs, and each foreign key is skewed so that one
hot key accounts for a third of the rows.
"""

import random
from datetime import datetime, timedelta

from tests.support.reports import make_edge_case_archives, make_edge_case_files

_BOUNDARY_TIMESTAMPS = [
    "1969-12-31 23:59:30",
    "2005-01-01",
    "2019-01-01",
    "2019-05-31 08:00",
    "2019-12-30",
    "2020-01-01",
    "2020-01-06",
    "2020-02-29",
    "2020-02-29 08:00",
    "2020-04-15",
    "2020-04-15 12:00",
    "2020-06-15 12:00",
    "2020-10-15 12:00",
    "2020-11-01",
    "2020-12-01 12:00",
    "2020-12-16 12:00",
    "2020-12-31",
    "2021-01-01",
    "2021-01-04",
    "2021-01-15 12:00",
]
_OFFSET_SECONDS = [0, 0, 0, -1e-6, 1e-6, -30, 59.999999, 60, 3600, -7 * 86_400]

# All names and addresses are fictional.
_EMAILS = [
    "ana@example.org",
    " Ana@Example.org ",
    "anna@example.org",
    "aan@example.org",
    "ana@example.CON",
    "a+b@example.org",
    "1ana@example.org",
    "éva@example.org",
    "no address",
    "",
]
_NAMES = [
    "Ana",
    "ana",
    " Ana",
    "",
    "Éléonore",
    "ÉLÉONORE",
    "Featherstone",
    'Lee, "Jo"\r\n\\',
    "マキ",
]
_AMOUNTS = ["0.00", "-5.00", "2.50", "10.00", "10.00", "25.49", "9999999999.99"]


def generate_tables(seed=7):
    """Generate rows for every CRM table, keyed by table name."""
    rng = random.Random(seed)

    def pick_or_null(*values):
        return None if rng.random() < 0.06 else rng.choice(values)

    def pick_foreign_key(max_id):
        return 1 if rng.random() < 1 / 3 else pick_or_null(*range(1, max_id + 5))

    def pick_timestamp(start=0, stop=len(_BOUNDARY_TIMESTAMPS)):
        boundary = datetime.fromisoformat(rng.choice(_BOUNDARY_TIMESTAMPS[start:stop]))
        return pick_or_null(boundary + timedelta(seconds=rng.choice(_OFFSET_SECONDS)))

    def make_user(user_id, updated_at):
        return {
            "id": user_id,
            "email": pick_or_null(
                *_EMAILS, *(f"u{rng.randrange(150)}@example.org" for _ in range(9))
            ),
            "first_name": pick_or_null("Ana", "Ana", *_NAMES),
            "last_name": pick_or_null(
                "Lee", "Lee", "Lee", "é" * 100, "é" * 101, *_NAMES
            ),
            "city": pick_or_null("Oak", " oak ", "", "Élan"),
            "state": pick_or_null("ny", " NY", "", "CA"),
            "longitude": pick_or_null(0.0, -0.25, -180.0, 180.0, 180.5, float("nan")),
            "latitude": pick_or_null(0.0, 40.5, -90.0, 91.0),
            "subscription_status": pick_or_null(
                *["subscribed"] * 3, "Subscribed", "NEVER", "bounced", " "
            ),
            "tag": pick_or_null("", "volunteer ", "ü" * rng.randrange(700)),
            "created_at": pick_timestamp(),
            "updated_at": updated_at,
        }

    def make_event(event_id, **columns):
        """Build an event row. Only old events have a null user_id; a recent one would empty the inactive segment."""
        user_id = pick_foreign_key(150)
        created_at = pick_timestamp() if user_id else pick_timestamp(stop=9)
        return {"id": event_id, "user_id": user_id, "created_at": created_at, **columns}

    users = [make_user(row_id, pick_timestamp()) for row_id in range(1, 151)]
    copied_users = [
        row for row in users[:60] if (row["updated_at"] or datetime.min).year < 2020
    ]
    snapshot = copied_users + [
        make_user(pick_foreign_key(150) or 2, pick_timestamp(stop=15))
        for _ in range(90)
    ]
    changes = [
        make_user(pick_foreign_key(150) or 2, pick_timestamp(start=9))
        for _ in range(240)
    ]
    feed = [
        {"seq": seq, "kind": kind, "received_at": "2020-12-01", **row}
        for seq, (kind, row) in enumerate(
            [("snapshot", row) for row in snapshot]
            + [("change", row) for row in changes]
        )
    ]
    opens = [
        make_event(row_id, mailing_id=pick_foreign_key(40)) for row_id in range(1, 501)
    ]
    return {
        "dmarc_files": make_edge_case_files(),
        "dmarc_archives": make_edge_case_archives(),
        "core_user": users,
        "user_feed": feed + rng.sample(feed, 40),
        "core_open": opens + rng.sample(opens, 40) + [opens[0]] * 60,
        "core_subscription": [
            make_event(row_id, list_id=pick_or_null(1, 2)) for row_id in range(1, 501)
        ],
        "core_mailing": [
            {
                "id": row_id,
                "created_at": pick_timestamp(start=13),
                "expected_send_count": pick_or_null(
                    0, 100, 100, 43_999, 44_000, 90_000
                ),
                "subject": pick_or_null("", " Act now ", "📣" * 51),
            }
            for row_id in range(1, 41)
        ],
        "campaigner_list": [
            {
                "campaigner_id": pick_foreign_key(40),
                "first_name": pick_or_null("Ana", "Ben"),
                "last_name": pick_or_null("Lee"),
                "team": pick_or_null("Climate", " climate", "", "Vote"),
            }
            for _ in range(50)
        ],
        "core_action": [
            make_event(
                row_id,
                page_id=pick_foreign_key(8),
                mailing_id=pick_foreign_key(40),
                referring_user_id=pick_foreign_key(150),
                source=pick_or_null(
                    "mailing", "website", "website", "import", "Import", " share ", ""
                ),
                status=pick_or_null(
                    "complete", "complete", "complete", "Complete", "spam"
                ),
                updated_at=pick_timestamp(),
            )
            for row_id in range(1, 401)
        ],
        "core_order": [
            make_event(
                row_id,
                action_id=pick_foreign_key(400),
                status=(
                    "completed"
                    if row_id == 1
                    else pick_or_null(*["completed"] * 5, "Completed")
                ),
                total=pick_or_null(*_AMOUNTS),
            )
            for row_id in range(1, 201)
        ],
        "core_transaction": [
            {
                "id": row_id,
                "order_id": pick_foreign_key(200),
                "created_at": pick_timestamp(),
                "type": pick_or_null(
                    "sale", "sale", "sale", "credit", "refund", "SALE"
                ),
                "status": pick_or_null(*["completed"] * 8, ""),
                "success": pick_or_null(*[1] * 8, 0),
                "amount": pick_or_null(*_AMOUNTS),
            }
            for row_id in range(1, 801)
        ],
        "core_orderrecurring": [
            {
                "id": row_id,
                "order_id": pick_foreign_key(200),
                "status": pick_or_null("active", "active", "Active", "canceled"),
                "account": pick_or_null("primary", "primary", "Primary", "wallet pay"),
                "amount": pick_or_null(*_AMOUNTS),
                "created_at": pick_timestamp(),
            }
            for row_id in range(1, 121)
        ],
    }
