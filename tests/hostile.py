"""Generators for a small adversarial dataset covering every input table.

The data includes hot keys, ties, cycles, duplicates, out-of-order rows spread across files, and many kinds of
malformed values. All of it is synthetic, including the credentials and the deliberately corrupted text.
"""

import json
from pathlib import Path
from random import Random
from types import SimpleNamespace

from tests.model import ciphers, messages
from tests.model import terms as T
from tests.tables import (
    KEYS,
    PARTNER_SECRET,
    time_at,
    delivery,
    make_key_rows,
    append_tables,
    make_rule_rows,
)

SPECIAL_CHARS = 'q"\\u001F\x0b\x1f\x7f\u2028é\uffff😀'
SUBJECTS = [
    *(
        "orders.north.created.n1",
        "orders.south.secret.n2",
        "orders..created.",
        "orders",
        "orders.a b/../c.é",
    ),
    *(
        "payments.north.captured.n1",
        "payments.north.refunded.n2",
        "partner.x.invoice.n1",
        "sensor.core.track.hub0",
    ),
    *(
        "sensor.*.track.>",
        "sensor.n+(0)$",
        "",
        "...",
        "sensor." + "x" * 130,
        f"sensor.{SPECIAL_CHARS}",
        "sensor.a.b\n",
    ),
    *(f"sensor.core.reading.n{number}" for number in range(24)),
]
BODIES = [
    *(
        b"",
        b" \t",
        b"null",
        b"-0",
        b"1 2",
        b"{}x",
        b"[1,]",
        b"NaN",
        b"1E400",
        b"9" * 400,
        b"\xef\xbb\xbf{}",
        b"\xff\0",
    ),
    *(
        b'{"a":1,"a":2}',
        b'{"a":{"b":1,"\\u0062":2}}',
        b'"\\ud800"',
        b'"\\ud83d\\ude00"',
        b"\xed\xa0\x80",
        b"'a'",
    ),
    b' {"z":1.50,"\xf0\x9f\x98\x80":1E3,"\xef\xbf\xbf":-0.0,"big":12345678901234567890123,"s":1e-5,"l":2e23}\n',
    *(
        SPECIAL_CHARS.encode(),
        json.dumps(SPECIAL_CHARS).encode(),
        b"x" * 3000,
        bytes(range(256)),
    ),
    *(
        json.dumps({"order": {"id": key}}).encode()
        for key in (7, "7", " 7\u2003", 7.0, 1e-7, True, None, [], " ", "a")
    ),
    json.dumps(
        T.seal(b"inner", "data-2026", KEYS["data-2026", "aes-256-gcm"])
    ).encode(),
]
TIMES = [
    *(
        "2026-03-02T09:00:00",
        "2026-03-02T09:00:00.123456789Z",
        "2026-03-03T09:00:00.5+23:59",
        "2026",
        "",
        "T10:00",
    ),
    *(
        "2026-02-30T00:00:00Z",
        "2026-03-02 09:00:00",
        "1969-12-31T23:59:59Z",
        "2200-12-31T23:59:59-01:00",
    ),
    *(
        "2026-03-02T24:00:00Z",
        "2026-03-02T09:00:60Z",
        "2026-03-02T09:00:001",
        "2026-03-02T09:00:00Z\n",
    ),
]
MISSION_METADATA_VALUES = [
    *(
        " ",
        "[]",
        "{",
        '{"a":1,"a":1}',
        "{}",
        '{"profile":["event-context"]}',
        '{"x":[' + "1e15," * 500 + "1]}",
    ),
    *(
        json.dumps({"profile": "event-context", **fields})
        for fields in (
            *(
                {},
                {"phase": 1.0},
                {"API_Key": 1},
                {"9": 1},
                {"a\n": 1},
                {"n": 2**53},
                {"n": 2**53 - 1},
                {"s": "\t"},
            ),
            *(
                {"d": [[[[[[[1]]]]]]]},
                {"d": [[[[[[[[1]]]]]]]]},
                {"d": [[[[[[[[]]]]]]]]},
                {"s": "é" * 1400},
            ),
        )
    ),
]
SECURITY_PROFILES = [
    *(
        {},
        {"profile": None},
        {"other": 1},
        {"extensions": []},
        {"extensions": {"a": 1}, "owner": " desk\u00a0"},
        [],
    ),
    *(
        {"labels": None, "priority": " "},
        {"labels": " a;;a;b"},
        {"labels": ["a;b"]},
        {"labels": [None]},
        {"owner": 1},
    ),
    *(
        {"classification": None, "releasability": ["GROUP-A", " GROUP-A"]},
        {"releasability": "group-a"},
    ),
    *({"owner": "😀" * 512, "classification": "PUBLIC"}, {"policy_id": "x" * 513}),
    {"labels": list(map(str, range(129)))},
]
HEADERS = {
    "Bus-Msg-Id": [
        "hot",
        "hot",
        "hot",
        "m-1",
        "m/1",
        " m-1",
        "",
        None,
        "é" * 300,
        "x" * 1100,
        SPECIAL_CHARS,
    ],
    "message-id": ["m-2", ""],
    "Bus-Msg-Size": ["0", " 64\t", "-4", "1.5", "9" * 19, "٣"],
    "Bus-Time-Stamp": TIMES,
    "Relay-Priority": [
        "urgent",
        " URGENT\x1c",
        "normal",
        "flash",
        "asap",
        " ",
        "p" * 65,
        "ur\x07gent",
        "İmmediate",
    ],
    "Relay-Classification": ["SECRET", "PUBLIC", "null", "", SPECIAL_CHARS],
    "Relay-Labels": [
        "audit",
        " audit ;edge;audit;;",
        ";",
        "null;training",
        SPECIAL_CHARS,
        ";".join(map(str, range(70))),
    ],
    "Relay-Mission-Metadata": MISSION_METADATA_VALUES,
    "Relay-Security-Labels": [" ", "{", *map(json.dumps, SECURITY_PROFILES)],
    "Relay-Previous-Custody-Hash": ["", " " + "aB" * 32, "c" * 128, "c" * 65],
    "Relay-Route": ["cache", " cache"],
    "X-Session-Token": ["made-up"],
    "X-Comment": ["a" * 255 + "é", "a" * 254 + "😀", "a" * 253 + "😀", "a" * 256],
    "traceparent": ["00"],
}
OPTIONAL_TARGET = {"required": False, "minimum_wait_ms": 100, "timeout_ms": 1000}
SIGNATURE_SETTINGS = {
    "enabled": True,
    "signed_fields": ["subject", "labels", "message_id"],
}
RULES = [
    (
        "defaults",
        "sensor.*.track.*",
        {"priority": None, "labels": [], "mission_metadata": None},
    ),
    (
        "defaults",
        "sensor.>",
        {
            "priority": "high",
            "labels": ["sensor"],
            "mission_metadata": {"profile": "é"},
        },
    ),
    ("defaults", "*.*.>", {"classification": "INTERNAL"}),
    (
        "authenticity",
        "payments.>",
        {"algorithm": "hmac-sha256", "key_id": "sign-payments", **SIGNATURE_SETTINGS},
    ),
    ("authenticity", "*.>", {"enabled": False}),
    (
        "public_key",
        "partner.>",
        {"algorithm": "ed25519", "key_id": "sign-partner", **SIGNATURE_SETTINGS},
    ),
    ("encryption", "payments.*.refunded.*", {"enabled": False}),
    ("encryption", "payments.>", {"enabled": True, "key_id": "data-2026"}),
    ("encryption", "*.*.secret.>", {"enabled": True, "key_id": "data-2025"}),
    ("policy", "orders.>", {"max_payload_bytes": 2000}),
    (
        "policy",
        "orders.*.secret.*",
        {
            "require_encrypted_payload": True,
            "allowed_mission_metadata_keys": ["profile"],
        },
    ),
    ("policy", "payments.>", {"require_encrypted_payload": True}),
    (
        "policy",
        "partner.>",
        {
            "require_priority": True,
            "require_classification": True,
            "required_labels": ["audit"],
        },
    ),
    ("policy", "sensor.*.track.*", {"require_mission_metadata": True}),
    ("policy", "sensor.>", {}),
    (
        "table_route",
        "orders.>",
        {"table": "orders", "strategy": "payload_field", "payload_field": "order.id"},
    ),
    ("table_route", "payments.>", {"table": "payments", "strategy": "message_id"}),
    (
        "table_route",
        "partner.>",
        {
            "table": "texts",
            "strategy": "payload_field",
            "payload_field": "_relay.sha256",
        },
    ),
    (
        "route",
        ">",
        {
            "name": "urgent",
            "priority": ["urgent"],
            "targets": [{"sink": "read_model", "required": True}],
        },
    ),
    (
        "route",
        "*.*.*.*",
        {
            "name": "cached",
            "headers": [{"name": "relay-route", "values": ["cache"]}],
            "targets": [
                {"sink": "read_model", **OPTIONAL_TARGET, "timeout_ms": 5000},
                {"sink": "main", **OPTIONAL_TARGET},
            ],
        },
    ),
    (
        "route",
        ">",
        {
            "name": "audited",
            "labels_any": ["audit", "null"],
            "labels_none": ["training"],
            "targets": [
                {"sink": "main", "required": True},
                {"sink": "read_model", **OPTIONAL_TARGET, "minimum_wait_ms": 250},
            ],
        },
    ),
    (
        "visibility",
        "orders.>",
        {"action": "allow", "display": "label", "label": "other"},
    ),
    ("visibility", "*.*.secret.>", {"action": "deny"}),
    ("visibility", "sensor.>", {"action": "allow", "display": "raw"}),
    ("visibility", "payments.>", {"action": "allow", "display": "redacted"}),
    ("visibility", "partner.>", {"action": "allow", "display": "hash"}),
    ("advisory", "$BUS.NAK.*", {"kind": "nak"}),
    ("advisory", "$BUS.TERM.>", {"kind": "terminated"}),
    ("advisory", "$BUS.OTHER", {}),
    *(
        ("subscription", pattern, {"consumer": "fine", "base": "*.>"})
        for pattern in ("sensor.>", "*.*.*.*", "x.y")
    ),
    ("subscription", "sensor.n+(0)$", {"consumer": "literal", "base": "sensor.*"}),
    ("subscription", "sensor.>", {"consumer": "wide", "base": "sensor.*.*"}),
    ("subscription", "orders", {"consumer": "short", "base": "orders.>"}),
    ("subscription", "orders..created.", {"consumer": "broken", "base": ">"}),
    ("subscription", "nowhere.>", {"consumer": "idle", "base": ">"}),
]
METRIC_SPECS = [
    ("messages_fetched_total", "counter", None),
    ("messages_written_total", "counter", "messages_stored_total"),
    ("ack_errors_total", "counter", None),
    ("current_batch_messages", "gauge", "current_batch_size"),
    ("sink_batch_write_seconds", "observation", "batch_write_seconds"),
]
NUMBERS = [
    0,
    3,
    12.0,
    -0.0,
    0.1,
    4.7e-05,
    1772610370.125,
    2e23,
    1234567890123.5,
    2**-44,
    10**20,
]


def deliveries(random: Random) -> list[dict]:
    rows = []
    for i in range(1, 700):
        headers = [
            (name, random.choice(values))
            for name, values in HEADERS.items()
            if random.random() < 0.3
        ]
        for name, _ in headers[: random.choice([0, 0, 2])]:
            name_variant = random.choice(
                [name, f" {name}\t", name.upper(), None, " ", f"{name}\x01"]
            )
            headers.insert(
                random.randrange(len(headers)),
                (name_variant, random.choice(HEADERS[name])),
            )
        headers += random.choices(
            [[], [None], [(f"X-{n}", "v") for n in range(130)]], [50, 1, 1]
        )[0]
        row = delivery(
            i * 3,
            headers,
            batch_id=random.choice([7, i // 2, i // 2]),
            subject=random.choice(
                [random.choice(SUBJECTS[:9]), random.choice(SUBJECTS)]
            ),
            body=random.choice([b"", *BODIES]) * (400 if i in (50, 51) else 1),
            stream_name=random.choice(
                ["HOT", "HOT", "HOT", "HOT", "A:1", "A/1", "..", "", None]
            ),
            stream_sequence=random.choice(
                [5, random.randint(1, 300), i // 3 + 400, 6 * 10**9 + i, None]
            ),
            consumer=random.choice(["hot", "hot", "", None, "other"]),
            num_delivered=random.choice([1, 1, 2, 6, 0, None, 2**31 - 1]),
            num_pending=random.choice([None, random.randrange(99)]),
            published_at=random.choice(
                [None, *(time_at(20 * random.randint(-2, 60)) for _ in range(6))]
            ),
            received_at=time_at(
                60 * random.randrange(400) + random.choice([0, 0, 1e-6])
            ),
        )
        rows.append(add_signature_headers(row, random))
    for n in range(110):
        rows.append(
            delivery(
                5000 + n,
                {"Bus-Msg-Id": "hot"},
                batch_id=1000 + n,
                published_at=time_at(40 * (n % 70)),
            )
        )
    # Each batch shares one stream sequence number with the next, so batch outcomes alternate along the chain.
    for n in range(90):
        rows.append(
            delivery(
                6000 + n,
                batch_id=2000 + n // 2,
                stream_name="CHAIN",
                stream_sequence=(n + 3) // 2,
            )
        )
    # Exceed the default JSON parser limits on key length (including header names) and nesting depth.
    long_name = "k" * 60_000
    rows.append(delivery(6500, body=json.dumps({long_name: 1}).encode(), batch_id=2500))
    rows.append(delivery(6501, {long_name: "v"}, body=b"text", batch_id=2500))
    rows += [
        delivery(6502 + depth % 2, body=b"[" * depth + b"]" * depth, batch_id=2501)
        for depth in (901, 5000)
    ]
    return rows + [
        delivery(7000, body=b"y" * 1_100_000, batch_id=3000),
        delivery(7001, batch_id=3001),
    ]


def add_signature_headers(row: dict, random: Random) -> dict:
    signers = {
        "payments": ("hmac-sha256", "sign-payments"),
        "partner": ("ed25519", "sign-partner"),
    }
    if not (signer := signers.get(row["subject"].split(".")[0])):
        return row
    (algorithm, key_id), text = signer, T.Delivery(**row).signed_text(
        *signer, SIGNATURE_SETTINGS["signed_fields"]
    )
    is_asymmetric = algorithm == "ed25519"
    signature = (
        ciphers.ed25519_sign(PARTNER_SECRET, text.encode())
        if is_asymmetric
        else T.hmac_sha256(KEYS[key_id, algorithm], text)
    )
    header_variants = {
        "Relay-Auth-Algorithm": [
            f" {algorithm.upper().replace('-', '_')}",
            " ",
            "none",
        ],
        random.choices(["Relay-Auth-Key-Id", "Relay-Auth-\u212aey-Id"], [12, 1])[0]: [
            key_id,
            None,
            key_id.upper(),
        ],
        "Relay-Auth-Signature": [
            T.encode_base64(signature),
            T.encode_base64(signature[::-1]),
            T.encode_base64(signature).rstrip("="),
        ],
    }
    auth_headers = [
        {"name": name, "value": random.choices(values, [12, 1, 1])[0]}
        for name, values in header_variants.items()
    ]
    return row | {"headers": [*(row["headers"] or []), *auth_headers]}


def build_encrypted_variants(plaintext: bytes, key_id: str) -> list[dict]:
    """Return a valid encryption envelope followed by corrupted variants."""
    valid_envelope = T.seal(plaintext, key_id, KEYS[key_id, "aes-256-gcm"])[
        "_relay_encryption"
    ]
    overrides = [
        *(
            {},
            {"plaintext_sha256": None, "plaintext_size_bytes": None},
            {"key_id": "sign-outbound"},
            {"version": 2},
        ),
        *(
            {"algorithm": "none"},
            {"nonce": "AAAA"},
            {"nonce": None},
            {"ciphertext": "AAAA"},
            {"ciphertext": "*"},
        ),
        *(
            {"ciphertext": T.encode_base64(bytes(30))},
            {"plaintext_size_bytes": "5"},
            {"plaintext_sha256": 1},
        ),
    ]
    return [{"_relay_encryption": valid_envelope | override} for override in overrides]


def stored_events(random: Random) -> list[dict]:
    encrypted_payloads = [
        *build_encrypted_variants(b"\xffbody", "data-2025"),
        *build_encrypted_variants(b"", "data-2026")[:1],
    ]
    payloads = [
        None,
        "null",
        "{",
        '{"b": 1.50, "a": "\\u00e9"}',
        *map(json.dumps, encrypted_payloads),
    ]
    payloads.append(
        json.dumps(encrypted_payloads[0]).replace("_relay_enc", "\\u005frelay_enc")
    )
    wrappers = [
        T.wrap_payload(SPECIAL_CHARS.encode(), "text"),
        T.wrap_payload(b"\xff", "bytes"),
        {"_relay": None},
    ]
    wrappers += [
        wrappers[0] | {"payload": "edited"},
        {"order": {"id": 7}},
        {"order": {"id": " 7"}},
    ]
    payloads += map(json.dumps, wrappers)
    rows, hashes = [], []
    for i in range(1, 260):
        metadata = {
            "causation_id": random.choice(
                [f"e{i - 1}"] * 40 + [f"e{random.randint(1, 260)}", "gone", "", 5]
            ),
            "correlation_id": random.choice(["hot", f"c{i // 2}", f"c{i // 2}", "", 1]),
            "track_id": random.choice(
                ["T-0001", f"c{(i + 1) // 2}", f"c{(i + 1) // 2}", None]
            ),
            "tasking_id": f"k{i}",
            "mission_id": random.choice(["M-0001", "m-0001"]),
            "phase": random.choice(["find", "find", "fix", "", None]),
        }
        if i > 240:
            metadata = {"causation_id": f"e{241 + (i - 240) % 12}"}
        metadata_variants = [
            json.dumps(metadata),
            '{"mission_id":"\\u004d-0001"}',
            "null",
        ]
        row = {
            "stream_name": random.choice(["HOT", "HOT", "HOT", "OLD"]),
            "stream_sequence": 2 * i,
            "subject": random.choice(SUBJECTS[:15]),
            "message_id": random.choices([f"e{i}", "e3", "", None], [60, 1, 1, 1])[0],
            "classification": random.choice(["SECRET", SPECIAL_CHARS, None]),
            "labels": random.choice(["review", "a;review", " review", None]),
            "created_at_ns": random.choice(
                [None, T.to_epoch_nanos(time_at(random.choice([0, -300, 5, 6])))]
            ),
            "published_at_ns": random.choice(
                [None, 1, T.to_epoch_nanos(time_at(random.randint(-9, 9)))]
            ),
            "received_at_ns": T.to_epoch_nanos(time_at(random.randrange(3))),
            "stored_at_ns": T.to_epoch_nanos(time_at(3)) + i,
            "payload_json": random.choice(payloads),
            "mission_metadata_json": random.choices(metadata_variants, [60, 1, 1])[0],
            "security_labels_json": random.choice(
                [None, '{"classification":"SECRET"}', '{"classification":1}']
            ),
        }
        previous_hashes = [
            record_hash
            for stream, record_hash in hashes
            if stream == row["stream_name"]
        ] or [None]
        custody = {
            "algorithm": random.choice(["sha256", "sha256", "sha512", None]),
            "key_id": None,
            "payload_hash": random.choice(
                [None, T.digest('{"a":"é","b":1.5}'), T.digest("null")]
            ),
            "metadata_hash": random.choice([None, None, "x"]),
            "previous_record_hash": random.choice(
                [previous_hashes[-1]] * 20
                + [random.choice(previous_hashes), "same", "lost", None]
            ),
        }
        record_hash = T.digest(
            messages.serialize_custody_record(SimpleNamespace(**row), **custody)
        )
        hashes.append(
            (
                row["stream_name"],
                random.choices([record_hash, "same", None], [20, 5, 1])[0],
            )
        )
        rows.append(row | {"custody": custody | {"record_hash": hashes[-1][1]}})
    return rows


def spool_files(random: Random) -> list[dict]:
    def make_record(index, **overrides):
        envelope = {
            "subject": "orders.a",
            "headers": {"a": "b"},
            "data_b64": T.encode_base64(bytes(index % 3)),
            **overrides,
        }
        base_fields = {
            "schema": "relay.spool.record.v1",
            "schema_version": 1,
            "idempotency_key": f"k{index % 70}",
        }
        return {**base_fields, "envelope": envelope}

    def make_wrapper(**fields):
        rank = random.choice([0, 2, 5, 1.0, 2**63])
        spooled_at = random.choice([7, 9, "1"])
        sort_fields = {"priority_rank": rank, "spooled_at_epoch_ns": spooled_at}
        return json.dumps(
            {
                "schema": "relay.spool.wrapper.v1",
                "schema_version": 1,
                **sort_fields,
                **fields,
            }
        )

    encrypted_records = build_encrypted_variants(
        json.dumps(make_record(1)).encode(), "spool-edge"
    )
    plain_wrappers = [
        make_wrapper(encrypted=False, record=make_record(i)) for i in range(90)
    ]
    edge_cases = [
        None,
        "{",
        "[]",
        make_wrapper(record=make_record(1)),
        make_wrapper(encrypted=True, record=make_record(1)),
    ]
    edge_cases += [
        make_wrapper(encrypted=True, encrypted_record=record)
        for record in encrypted_records
    ]
    invalid_overrides = {"subject": ""}, {"headers": []}, {"data_b64": "A"}
    edge_cases += [
        make_wrapper(encrypted=False, record=make_record(2, **override))
        for override in invalid_overrides
    ]
    files = [
        ("hot", f"{i}.spool.json", content)
        for i, content in enumerate([*plain_wrappers, edge_cases[-1]])
    ]
    for i, content in enumerate(edge_cases):
        files += [
            (f"n{i}", "😀.spool.json", content),
            (f"n{i}", "\uffff.spool.json", plain_wrappers[i]),
        ]
    files.append(("idle", "a.spool.json.tmp", plain_wrappers[0]))
    return [dict(zip(("node", "file_name", "content"), file)) for file in files]


def dead_letters(random: Random) -> list[dict]:
    errors = [
        None,
        5,
        "",
        " plain ",
        "éuser=a ñ10.0.0.1é 1.2.3.4.5 x_token=b",
        "(Description=(a)\u2028(b)) left\r\n",
    ]
    errors += ["HTTPS://h/a,b) Password : made-up; secret= username:x"]
    errors += [f"row {n} of 'a.b{n}' too long" for n in range(5)]
    rows = []
    for i in range(150):
        fields = {
            "stream": random.choice(["HOT", "HOT", "HOT", "GONE", "", None, 5]),
            "stream_sequence": random.choice(
                [5, 5, random.randint(-3, 700), 10**10, 5.0, 2**63, None]
            ),
            "idempotency_key": random.choice(["hot", f"k{i}", f"k{i // 3}", "", None]),
            "payload_base64": random.choice([None, None, "", "QQ==", "QQ", "Q Q="]),
            "error_type": random.choice(["A", "B", None]),
            "error": random.choice(errors),
            "subject": random.choice(["orders.a", 1]),
            "headers": random.choice([{"a": "b"}, None]),
        }
        document = random.choices(
            [json.dumps(fields), json.dumps(fields)[:-1], None], [20, 1, 1]
        )[0]
        rows.append(
            {
                "letter_id": i,
                "published_at": time_at(random.randrange(99)),
                "document": document,
            }
        )
    return rows


def advisories(random: Random) -> list[dict]:
    types = [
        f"bus.advisory.v1.{kind}" for kind in ("nak", "terminated", "max_deliver", "x")
    ]
    rows = []
    for _ in range(150):
        advisory = {
            "type": random.choice([*types, 1]),
            "stream": random.choice(["HOT", "HOT", "HOT", "", None]),
            "stream_seq": random.choice([5, 5, random.randint(1, 300), "5"]),
            "padding": " " * random.choices([0, 66_000], [30, 1])[0],
        }
        body = random.choices(
            [json.dumps(advisory).encode(), b"[]", b"\xff", None], [12, 1, 1, 1]
        )[0]
        subject = random.choice(
            ["$BUS.NAK.a", "$BUS.TERM.a.b", "$BUS.OTHER", "$BUS.TERM"]
        )
        rows.append(
            {
                "subject": subject,
                "received_at": time_at(60 * random.randrange(400)),
                "body": body,
            }
        )
    return rows


def metric_events(random: Random) -> list[dict]:
    names = [
        *(spec[0] for spec in METRIC_SPECS),
        "current_batch_size",
        "retry_backoff_delay_seconds",
    ]
    values = [*range(9), 0.25, -1.5, None, float("nan"), float("inf"), float("-inf")]
    rows = [
        {
            "event_id": i,
            "worker": random.choices(["hot", "w1", "w2"], [20, 6, 1])[0],
            "cycle_id": random.choice([None, *range(12)]),
            "recorded_at": time_at(random.randrange(9)),
            "name": random.choice(names),
            "value": random.choice(values),
        }
        for i in range(600)
    ]
    return rows + [
        {
            "event_id": 600,
            "worker": "silent",
            "recorded_at": time_at(0),
            "name": "other",
        }
    ]


def metric_snapshots(random: Random) -> list[dict]:
    def make_series(labels, **overrides):
        value = random.choice(NUMBERS)
        return {
            "kind": "counter",
            "name": "messages_written_total",
            "value": value,
            "labels": labels,
        } | overrides

    edge_cases = [
        {"schema": "x"},
        {"generated_at_epoch_seconds": -1},
        {"gauges": []},
        {"counters": {"a": True}},
    ]
    edge_cases += [
        {"observations": {"a": {"sum": None}}},
        {"observations": {"a": 1}},
        {"labeled_metrics": {}},
    ]
    invalid_series = [
        None,
        make_series({}),
        make_series({"a": "b c"}),
        make_series({"a\n": "b"}),
        make_series({"a": 1}),
    ]
    invalid_series += [
        make_series({"a": "b"}, value=-1),
        make_series({"a": "b"}, kind="gauge"),
        make_series({"a": "b"}, name="x"),
    ]
    edge_cases += [{"labeled_metrics": [entry]} for entry in invalid_series]
    edge_cases += [
        {
            "labeled_metrics": [
                make_series({"a": "b", "c": "d"}),
                make_series({"c": "d", "a": "b"}),
            ]
        }
    ]
    edge_cases += [
        {"labeled_metrics": None},
        {"counters": {}, "gauges": {}, "observations": {}, "labeled_metrics": []},
    ]
    counters = [
        "messages_fetched_total",
        "messages_written_total",
        "messages_failed_total",
        "messages_stored_total",
    ]
    counters += [
        "ack_errors_total",
        f"messages_{SPECIAL_CHARS}]__",
        "current_batch_messages",
    ]
    rows = []
    for i, override in enumerate([{}] * 40 + edge_cases):
        collected_at = time_at(60 * random.randrange(20))
        gauges = {
            "current_batch_messages": -2.5,
            "last_sink_success_epoch_seconds": time_at(300).timestamp(),
        }
        summary = {"sum": random.choice(NUMBERS), "x": ""}
        document = {
            "schema": "relay.metrics.snapshot.v1",
            "generated_at_epoch_seconds": collected_at.timestamp()
            - random.choice([0, 60, 60.0004, 60.001, -5.25]),
            "counters": {
                name: random.choice(NUMBERS) for name in random.sample(counters, 5)
            },
            "gauges": dict(random.sample(list(gauges.items()), 1)),
            "observations": {
                "sink_batch_write_seconds": summary,
                "batch_write_seconds": {},
            },
            "labeled_metrics": [
                make_series({"c": "d", "a": "b"}),
                make_series({"a": "b.c.d"}),
                make_series({"_z__": "_x__y-"}),
            ],
        }
        base_row = {
            "snapshot_id": i,
            "worker": random.choice(["hot", "hot", "w1"]),
            "collected_at": collected_at,
        }
        rows.append(base_row | {"document": json.dumps(document | override)})
    return rows + [{"snapshot_id": 99, "worker": "mute", "collected_at": time_at(0)}]


def monitor_polls(random: Random) -> list[dict]:
    rows = []
    for i in range(80):
        values = [*NUMBERS, 2**63 + 1, True, False, SPECIAL_CHARS, None, [], {}]
        response = {
            "cpu": random.choice(values),
            "store": {"stats": {"messages": random.choice(values)}},
        }
        document = random.choices(
            [json.dumps(response), '{"store.stats.messages":1}', "[]", None],
            [12, 1, 1, 1],
        )[0]
        endpoint = random.choice(["/health", "/Server-Info", "/peers"])
        status = random.choice([200, 200, 299, 300, None])
        base_row = {"poll_id": i, "server": "s", "polled_at": time_at(0)}
        rows.append(
            base_row
            | {"endpoint": endpoint, "status_code": status, "document": document}
        )
    return rows


def package_files(random: Random) -> list[dict]:
    rows = []
    for i in range(60):
        files = {
            f"{role}.json": role.encode()
            for role in ("payload", "metadata", "evidence")
        }
        entries = [
            {
                "role": path[:-5],
                "path": path,
                "size_bytes": len(content),
                "sha256": T.digest(content),
            }
            for path, content in files.items()
        ]
        custody = {f"{entry['role']}_sha256": entry["sha256"] for entry in entries}
        paths = (
            "",
            "/a",
            "a\\b",
            "a/../b",
            "..",
            "a..b",
            "a\0",
            "..\n",
            "manifest.json",
        )
        overrides = [
            {},
            {"size_bytes": 1},
            {"size_bytes": 7.0},
            {"sha256": "x"},
            *({"path": path} for path in paths),
        ]
        modified_entry = entries[0] | random.choice(overrides)
        entries = random.choice(
            [
                entries,
                [*entries, modified_entry],
                [modified_entry, *entries],
                [modified_entry, *entries[1:]],
                [],
            ]
        )
        custody = random.choices([custody, 1], [5, 1])[0]
        manifest = {
            "schema": "relay.handoff_package.v1",
            "files": entries,
            "custody": custody,
        }
        files["manifest.json"] = json.dumps(manifest).encode()
        files |= random.choice(
            [{}, {}, {}, {"/a": b"x"}, {"payload.json": None}, {"manifest.json": b"{"}]
        )
        rows += [
            {"package_id": f"p{i}", "path": path, "content": content}
            for path, content in files.items()
        ]
    return rows + [{"package_id": "loose", "path": "a"}]


def write_config_tables(data_dir: Path) -> str:
    """Write the rules, keys and metric specifications."""
    specs = [
        {
            "name": name,
            "kind": kind,
            "description": f"About {name}.",
            "legacy_name": legacy_name,
        }
        for name, kind, legacy_name in METRIC_SPECS
    ]
    return append_tables(
        data_dir,
        subject_rules=make_rule_rows(*RULES),
        key_ring=make_key_rows(),
        metric_specs=specs,
    )


def write_all_tables(data_dir: Path, seed: int = 1) -> str:
    """Write all input tables.

    Each data table is shuffled and split into two files, so streaming jobs see late rows and cross-batch duplicates.
    """
    random = Random(seed)
    unique_row_builders = (deliveries, stored_events, package_files)
    for builder in (
        *unique_row_builders,
        spool_files,
        dead_letters,
        advisories,
        metric_events,
        metric_snapshots,
        monitor_polls,
    ):
        rows = builder(random)
        rows += [] if builder in unique_row_builders else rows[:8] * 3
        random.shuffle(rows)
        for file_rows in (rows[::2], rows[1::2]):
            append_tables(data_dir, **{builder.__name__: file_rows})
    return write_config_tables(data_dir)
