"""A small synthetic dataset consisting mostly of edge cases.

It covers nulls in every nullable column, extreme keys and numbers, strings that sort differently
by code point and by UTF-16 code unit, timestamp ties, late events, duplicates, primary key
changes and malformed records.
"""

import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from rowtide.functions.times import DAY_MS, HOUR_MS
from rowtide.sales import SALES_TOPIC, SOURCE_SCHEMA
from rowtide.sources.dataset import PRIOR_DUMP_MS
from tests.support import as_json, record

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
START_MS = 1_740_787_200_000
KEYS = [
    -(2**40),
    -33,
    -1,
    0,
    *range(1, 40),
    *range(100, 900, 50),
    2**53 + 1,
    2**62,
    2**62 + 1,
]

# Cutoff timestamps used by the plans, so that some events fall exactly on a boundary.
BOUNDARIES_MS = [
    PRIOR_DUMP_MS,
    1_741_600_800_000,
    1_741_182_900_000,
    START_MS + 192 * HOUR_MS,
]

_TEXTS = ["north", "NORTH", "north ", "", "é", "é", "～", "\U0001f6d2", "a\"\\\t'"]
_VALUES = {
    "PROVIDER": _TEXTS[:4],
    "QUANTITY": [0, 1, 2, 3, 5, -4, 10**12, 10**19 - 1, -(10**19) + 1],
    "GD_BARCODE": ["01", "1", "2", "～", "\U0001f6d2"],
    "GD_NAME": [
        "green tea",
        "GREEN TEA ",
        "black tea",
        "mild soap",
        "soap",
        "?",
        "x" * 499,
    ],
    "P_DATE": ["1403/12/11", " "],
    "INVOICE_ID": ["A", "a", "B", "C", "D", ""],
    "NCODE_MASKED": [
        "12*34     ",
        " 12*34    ",
        "          ",
        "9\t        ",
        "7         ",
    ],
    "MOBILE_MASKED": ["09**1      ", "           "],
    "YEAR": [2024, 2**63 - 1, 2**63],
    "MONTH": [1, 12],
    "DAY": [1, -(2**63)],
    "CITY": _TEXTS[3:],
    "PROVINCE": _TEXTS[:6],
    "M_DATE": [
        -1000,
        0,
        DAY_MS - 1,
        *[START_MS - n * DAY_MS - 1 for n in (0, 6, 7, 30, 365)],
    ],
    "LATITUDE": [
        Decimal(x) for x in ("0", "-0.0000000001", "35.7", "35.71", "90", "-90.5")
    ],
    "LONGITUDE": [
        Decimal(x) for x in ("0", "51.4123456789", "-180", "-0.25", "9999999999.5")
    ],
    "PROVINCE_CODE": ["01", "1"],
    "MONTH_NAME": ["March"],
    "GD_CAT": ["tea", "Tea", "soap"],
    "GD_BRAND": _TEXTS[5:],
}


def generate_edge_case_tables(seed):
    """Generate shuffled rows for every table in the dataset, keyed by table name."""
    rng = random.Random(seed)
    events, prior_state, current_state = _generate_source_history(rng)
    change_log = _inject_delivery_faults(rng, events)
    tables = {
        "source_prior": _generate_dump(rng, prior_state),
        "source_now": _generate_dump(rng, current_state),
        "change_log": change_log,
        "replica_rows": _generate_faulty_replica(rng, prior_state, current_state),
        "topic_records": _generate_topic_records(rng, change_log),
        "offset_commits": _generate_offset_commits(rng),
        "captured_changes": _generate_captured_changes(rng),
        "commit_log": [
            (
                batch_id,
                f"hash{batch_id}",
                _ms_to_datetime(START_MS + batch_id * HOUR_MS + 600_000),
            )
            for batch_id in range(2, 291)
            if batch_id % 7
        ],
        "cdc_watermark": [
            *[
                ("customers", last_ts)
                for last_ts in (BOUNDARIES_MS[-1], BOUNDARIES_MS[-1], 5, None)
            ],
            ("CUSTOMERS", 2**62),
            ("shops", None),
            ("gone", 0),
            ("early", -5),
        ],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _ms_to_datetime(ms):
    return None if ms is None else EPOCH + timedelta(milliseconds=ms)


def _image(rng, key):
    return {"ID": key} | {
        name: rng.choice([*values, None]) for name, values in _VALUES.items()
    }


def _generate_source_history(rng):
    """Return the ordered ground-truth events, the state at the prior dump and the final state."""
    bursts = [START_MS + rng.randrange(280) * HOUR_MS for _ in range(40)]
    offsets_ms = [0, 0, 1, HOUR_MS // 2, HOUR_MS // 2 + 1, HOUR_MS]
    times = [
        rng.choice(bursts) + rng.choice(offsets_ms) for _ in range(400)
    ] + BOUNDARIES_MS * 4
    state, events, prior_state = {}, [], {}
    for ts_ms in sorted(times):
        key = 7 if rng.random() < 1 / 3 else rng.choice(KEYS)
        new_key = rng.choice(KEYS)
        old_row = state.get(key)
        random_value = rng.random()
        if old_row is None:
            changes = [(rng.choice("ccr"), None, _image(rng, key))]
        elif random_value < 0.15:
            changes = [("d", old_row, None)]
        elif random_value < 0.35 and new_key not in state:
            changes = [("d", old_row, None), ("c", None, old_row | {"ID": new_key})]
        else:
            updates = rng.sample(list(_image(rng, key).items()), rng.choice([0, 1, 4]))
            changes = [
                ("u", old_row if random_value < 0.9 else None, old_row | dict(updates))
            ]
        for op, before, after in changes:
            events.append({"before": before, "after": after, "op": op, "ts_ms": ts_ms})
            if after:
                state[after["ID"]] = after
            else:
                del state[key]
        if ts_ms <= PRIOR_DUMP_MS:
            prior_state = dict(state)
    return events, prior_state, state


def _inject_delivery_faults(rng, events):
    """Build a change log with dropped, late, redelivered, duplicate and malformed events."""
    faults = [
        *[{"op": op} for op in (None, "", "U", "m")],
        {"ts_ms": None},
        {"before": None, "after": None},
        {"op": "u", "after": _image(rng, None)},
        {"op": "d", "before": None, "after": _image(rng, 3)},
        {"op": "u", "after": dict.fromkeys(_VALUES) | {"ID": 4}},
        {"op": "c", "after": _image(rng, 1000), "ts_ms": 0},
        {"op": "r", "after": _image(rng, 1001), "ts_ms": -1},
    ]
    arrivals = []
    for change in events:
        batch = (change["ts_ms"] - START_MS) // HOUR_MS + 1
        for _ in range(rng.choice([0, *[1] * 16, 2, 2, 3])):
            arrivals.append(
                (min(288, batch + rng.choice([*[0] * 10, 3, 20, 90])), change)
            )
        if rng.random() < 0.12:
            arrivals.append((batch, change | rng.choice(faults)))
    arrivals.sort(key=lambda arrival: arrival[0])
    log = [
        change | {"seq": 3 * n, "batch_id": batch}
        for n, (batch, change) in enumerate(arrivals)
    ]
    return log + rng.choices(log, k=40)


def _generate_dump(rng, state):
    """Build a table dump in source types, with a few updates that have no change event."""

    def jitter_ms():
        return rng.choice([0.5, 0.5, 0.5, 0.25])

    images = [
        _image(rng, key) if rng.random() < 0.05 else row for key, row in state.items()
    ]
    return [
        {name.lower(): value for name, value in image.items()}
        | {
            "m_date": (
                None
                if image["M_DATE"] is None
                else _ms_to_datetime(image["M_DATE"] + jitter_ms())
            )
        }
        for image in images
    ]


def _generate_faulty_replica(rng, prior_state, current_state):
    def to_replica_row(image):
        row = {
            name.lower(): value for name, value in image.items() if value is not None
        }
        for name, value in list(row.items()):
            if name == "m_date":
                row[name] = _ms_to_datetime(value).date()
            elif name.endswith("_masked"):
                row[name] = value.strip(" ")
            elif isinstance(value, int) and not -(2**63) <= value < 2**63:
                row[name] = None
        return row | {
            "last_updated": _ms_to_datetime(rng.choice([None, 0, *BOUNDARIES_MS]))
        }

    images = [
        *rng.sample(list(prior_state.values()), 12),
        *rng.sample(list(current_state.values()), 25),
    ]
    rows = [
        to_replica_row(image) for image in images + [_image(rng, 7) for _ in range(80)]
    ]
    return rows + rng.choices(rows, k=10)


def _generate_topic_records(rng, change_log):
    # Synthetic payloads, deliberately malformed.
    malformed = [
        None,
        None,
        b"",
        b"null",
        b"[]",
        b'{"op":"c"',
        b'{"op":"c"} x',
        b'{"op":"\xff"}',
    ]
    records = []
    for offset, change in enumerate(change_log[-220:], start=10):
        payload = {name: change[name] for name in ("before", "after", "op", "ts_ms")}
        if image := payload["after"]:
            discount = {"DISCOUNT_PCT": rng.choice([15, 10**19 - 1])}
            added_fields = rng.choice(
                [{}, {"CHANNEL": "web"}, {"CHANNEL": None} | discount]
            )
            dropped_field = rng.choice(["GD_BRAND", None])
            payload["after"] = {
                k: v for k, v in (image | added_fields).items() if k != dropped_field
            }
        key = as_json(
            {"ID": (payload["after"] or payload["before"] or {}).get("ID")}
        ).encode()
        records.append(
            record(
                offset,
                rng.choice([*[payload] * 24, {}, *malformed]),
                partition=rng.randrange(3),
                topic=rng.choice(
                    [*[SALES_TOPIC] * 10, SALES_TOPIC.lower(), "heartbeat"]
                ),
                key=rng.choice([*[key] * 8, None, b"{"]),
            )
            | {"appended_at": _ms_to_datetime(START_MS + offset + rng.randrange(40))}
        )
    return records + rng.choices(records, k=25)


def _generate_offset_commits(rng):
    return [
        (
            commit_no,
            rng.choice(["sink", "Sink", "audit"]),
            rng.choice([SALES_TOPIC, "heartbeat"]),
            rng.randrange(4),
            rng.randrange(260),
            _ms_to_datetime(START_MS + commit_no // 5),
        )
        for commit_no in range(90)
    ]


def _generate_captured_changes(rng):
    def make_entry():
        names = ["A", "a", "B", "", None]
        values = ["1", "2", "", None]
        return {"col_name": rng.choice(names), "col_value": rng.choice(values)}

    rows = [
        {
            "seq": seq,
            "schema_name": rng.choice(
                [*[SOURCE_SCHEMA] * 6, SOURCE_SCHEMA.lower(), "OTHER"]
            ),
            "table_name": rng.choice(
                ["CUSTOMERS", "Customers", "CUſTOMERS", "a/b $%="]
            ),
            "op": rng.choice("cruuuuudm"),
            "ts_ms": BOUNDARIES_MS[-1] + rng.randrange(-5, 6),
            "row_key": rng.choice(["1", "1 ", "1|2", "2", "3", "", None]),
            "logged_cols": rng.choice(
                [
                    None,
                    [],
                    [make_entry()],
                    [make_entry(), None, make_entry(), make_entry()],
                ]
            ),
        }
        for seq in range(250)
    ]
    return rows + rng.choices(rows, k=20)
