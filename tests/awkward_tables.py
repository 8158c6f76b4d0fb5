"""Synthetic edge-case input tables with many ties, boundary values, duplicates and invalid values.

Costs and ratings are binary fractions, so sums are exact and ties do not depend on rounding.
"""

import json
import random
from datetime import timedelta
from itertools import product

from tests.support import NAN, at, make_raw_entry, report, make_request

INT_MAX = 2**31 - 1

PRICES = {
    "big": 64,
    "Big": 64,
    " big": 32,
    "mid": 16,
    "søl": 4,
    "𝔪ini": 1,
    "ﬁne": 1,
    "free": 0,
}
USERS = ["batch"] * 6 + [
    "",
    "ann",
    "Ann",
    "ann ",
    "bo",
    "chloé",
    "dee",
    "eli",
    "ﬁn",
    "𝔤us",
]
TAGS = ["writing"] * 4 + [
    "translation",
    "analysis",
    "general_qa",
    "Translation",
    "",
    None,
]
STATUSES = ["success"] * 7 + ["error"] * 4 + ["Success", "error ", "cancelled", None]
AGENTS = ["kit/1.0", " KIT /2/3", "kit", "/9", "", "  ", "Éd/1", "\tkit/1", None]
RATINGS = [3.5, 3.75, 4.0, 4.0, 4.125, 4.25, 4.5, 5.0, 1.0, NAN, None]
LATENCIES = [0, -1, None, 1, 1000, 1000, 60_000, 300_000, 600_000, 90_000_000]
TOKENS = [0, 0, 1, 99, 100, 100, 399, 400, 700, -1]
PROMPTS = [
    *["Write an email"] * 6,
    *[
        None,
        "",
        " ",
        "classic rock",
        "What is a prefix?",
        "EXPLAIN why, why",
        "what  is",
    ],
    *[
        "translation summary",
        "Summarize https://a.example",
        "newsletter",
        "our devs vs. theirs",
    ],
    *["sentiment HTTP://A.EXAMPLE", "show the whole", "```x", " a b\tc\x1cd​e\x85f "],
    *[
        "FİX it",
        "débug bugé",
        "🙂" * 60,
        "x " * 3000 + "compare",
        "write an email",
        "how\ndoes",
    ],
]
INVALID_TIMESTAMPS = [
    *[None, "", "pending", "2025-02-30T00:00:00Z", "0000-01-01 00:00:00", "2025-06-01"],
    *[
        "2025-06-01T24:00:00",
        "2025-06-01T00:00:60",
        "2025-06-01T00:00:00+18:01",
        "2025-6-1 0:0:0",
    ],
    *["2025-06-01T00:00:00.1234567", "2025-06-01T00:00:00\n", " 2025-06-01T00:00:00"],
    *["2025-06-01t00:00:00z", "2025-06-01T00:00:00+05:60", "2025-06-01T00:00:00+0530"],
    *["2025-06-01T00:00:00.", "２０２５-06-01T00:00:00", "2025-06-01T00:00:00 UTC"],
]
ZONE_OFFSETS = ["", "Z", "+05:30", "-18:00", "+18:00", "-00:00"]

# Offsets on and just either side of the minute, retry, session and cache time boundaries.
SECOND_OFFSETS = [
    0,
    0,
    0,
    1,
    59,
    60,
    120,
    300,
    600,
    1800,
    3600,
    5400,
    86_400,
    -1,
    -60,
    -300,
]
MICROSECOND_OFFSETS = [0, 0, 0, 1, -1]


def generate_edge_case_tables(seed, size=1500):
    choice = random.Random(seed).choice

    def add_jitter(timestamp):
        return timestamp + timedelta(
            seconds=choice(SECOND_OFFSETS), microseconds=choice(MICROSECOND_OFFSETS)
        )

    def random_base_fields():
        model = choice(list(PRICES))
        costs = [
            PRICES[model] * units / 1024 for units in (1, 1, 1, 2, 2, 3, 0, -1, 20)
        ]
        return {
            "user_id": choice(USERS),
            "cost": choice([*costs, NAN, None]),
            "model": model,
            "user_agent": choice(AGENTS),
            "input_tokens": choice(TOKENS),
            "output_tokens": choice(TOKENS),
        }

    def random_outcome(ratings):
        return {
            "latency_ms": choice(LATENCIES),
            "status": choice(STATUSES),
            "quality_score": choice(ratings),
        }

    def random_timestamp_str():
        local_time = add_jitter(at(days=choice([30, 91, 92, 93]))).replace(tzinfo=None)
        return choice(
            [local_time.isoformat(choice("T ")) + choice(ZONE_OFFSETS)] * 4
            + [choice(INVALID_TIMESTAMPS)]
        )

    def random_request_id():
        return choice([7, choice(range(7, 200, 7)), choice(range(10**12, 10**12 + 80))])

    def with_duplicates(rows):
        return rows + [choice(rows) for _ in range(len(rows) // 5)] + rows[:1] * 40

    logs = [
        make_request(
            request_id=row_id,
            timestamp=add_jitter(
                at(days=choice([0, 0, 0, 1, 2, 3, 9, 29, 30, 31, 33, 58, 92, 93]))
            ),
            query_text=choice(PROMPTS),
            query_category=choice(TAGS),
            **random_base_fields(),
            **random_outcome(RATINGS),
        )
        for row_id in [*range(7, 99, 7), *range(1000, 1000 + size)]
    ]
    logs += [choice(logs) | {"request_id": -row_id} for row_id in range(10, 40)]
    logs += [make_request(user_id="batch", status="error") for _ in range(size // 10)]
    logs += [
        make_request(model="once", input_tokens=INT_MAX, output_tokens=INT_MAX),
        make_request(model="unbilled", user_id="nobody", cost=None, latency_ms=None),
    ]
    raw_entries = [
        make_raw_entry(
            row_id,
            random_request_id(),
            add_jitter(at(days=choice([92, 93]))),
            **{"timestamp": random_timestamp_str(), **random_base_fields()}
            | choice(
                [{}] * 12
                + [{name: None} for name in ("user_id", "model", "input_tokens")]
            ),
        )
        for row_id in range(size // 5)
    ]
    raw_entries.append(
        make_raw_entry(-1, -1, at(days=92), input_tokens=INT_MAX, output_tokens=1)
    )
    raw_entries.append(
        make_raw_entry(-3, -3, at(days=92), timestamp="0001-01-01T00:00:00Z")
    )
    raw_entries.append(
        make_raw_entry(-4, -3, at(days=93), timestamp="1582-10-10T00:00:00Z")
    )
    raw_entries.append(make_raw_entry(-2, -2, at(days=92), output_tokens=None))
    reports = [
        report(
            row_id,
            random_request_id(),
            add_jitter(at(days=choice([92, 93]))),
            **random_outcome([*RATINGS, 0.0, 9.0]),
        )
        for row_id in range(size // 5)
    ]
    bodies = [
        json.dumps(
            {
                "timestamp": random_timestamp_str(),
                "query_text": choice(PROMPTS),
                **random_base_fields(),
            }
        )
        for _ in range(size // 10)
    ]
    return {
        "request_logs": logs,
        "raw_logs": with_duplicates(raw_entries),
        "request_telemetry": with_duplicates(reports),
        "log_records": [
            {
                "record_id": row_id,
                "body": choice([body] * 8 + [body[:-3], body + "}", "", None]),
            }
            for row_id, body in enumerate(bodies)
        ],
        "prompt_pool": [
            {
                "query_id": row_id,
                "query_text": choice(PROMPTS) or "",
                "query_category": choice(TAGS),
            }
            for row_id in range(0, size, 10)
        ],
        "prompt_templates": [
            {
                "template_id": 1,
                "category": "writing",
                "template_text": "Draft {a} on {b}, {a}",
            },
            {"template_id": 5, "category": "writing", "template_text": ""},
            {
                "template_id": 9,
                "category": "other",
                "template_text": "{{a}} and {unfilled}",
            },
        ],
        "slot_values": [
            {"value_id": 1, "slot": "a", "slot_value": "$1 \\n"},
            {"value_id": 2, "slot": "a", "slot_value": "{b}"},
            {"value_id": 3, "slot": "b", "slot_value": "é"},
            {"value_id": 4, "slot": "unused", "slot_value": "x"},
        ],
        "model_trials": [
            {**random_base_fields(), **random_outcome(RATINGS)}
            | {"trial_id": row_id, "request_id": row["request_id"], "model": model}
            for row_id, (row, model) in enumerate(
                product(logs[::3] + logs[::9], sorted({row["model"] for row in logs}))
            )
        ],
    }
