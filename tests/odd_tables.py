"""Small edge-case tables with nulls, ties, duplicates, boundary values and malformed JSON.

All data is synthetic, including the truncated and corrupted payloads. Values are sampled from
low-cardinality lists to maximize key collisions and ties between rows.
"""

import json
import math
import random
from datetime import timedelta

from tests.support import NOW

END_EPOCH = NOW.timestamp()
DAY = 86_400

TRACKS = ["hot"] * 6 + ["a", "A", "b", "c", "d", "é", "é", "\U0001f3b5", "￮", "", None]
NAMES = ["Luna", "luna", "Luna ", 'say "hi" \\', "two\nlines ", "", None]
COUNTRIES = ["US", "US", "CO", "ES", "MX", "AR", "co", "US ", "O'X", None]
EVENT_TYPES = ["recommendation", "search_result"] * 3 + [
    "new_release",
    "play",
    "skip",
    None,
]
POPULARITIES = [0, 0, 10, 39, 40, 55, 69, 70, 90, 100, -1, 255, None]
EDGE_CASE_EPOCHS = [
    0.0,
    -1.5,
    1e10,
    END_EPOCH * 1000,
    None,
    math.nan,
    math.inf,
    -math.inf,
]
EDGE_CASE_VALUES = [
    None,
    True,
    False,
    "55",
    "-7",
    "55.9",
    55.9,
    -0.5,
    "",
    "n/a",
    [1],
    {"score": 1},
]


def generate_tables(seed=7):
    """Generate all input tables as lists of dicts, keyed by table name."""
    rng = random.Random(seed)
    events = _generate_events(rng)
    payloads = _generate_payloads(rng, events)
    responses, lookups = _generate_responses(rng)
    return {
        "track_events": _with_duplicates(rng, events) + events[:1] * 30,
        "topic_messages": _generate_messages(rng, payloads),
        "archive_lines": _generate_archive_lines(rng, payloads),
        "feed_responses": responses,
        "album_responses": lookups,
        "prediction_log": _with_duplicates(rng, _generate_predictions(rng)),
        "scoring_requests": _with_duplicates(rng, _generate_requests(rng)),
        "holdout_scores": _with_duplicates(rng, _answers(rng, events)),
        **_generate_model_history(rng),
    }


def _with_duplicates(rng, rows):
    all_rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(all_rows)
    return all_rows


def _random_epoch(rng):
    days = rng.choice([0, 0, 1, 2, 7, 8, 14, 15, 30, 60])
    seconds = rng.choice(
        [0, 0, 0.5, 60, 1800, 1800.25, 3600, 3600.0000002, 7200, 40_000.123456, -30]
    )
    return END_EPOCH - days * DAY - seconds


def _random_epoch_with_edge_cases(rng):
    return rng.choice(EDGE_CASE_EPOCHS) if rng.random() < 0.1 else _random_epoch(rng)


def _random_datetime(rng):
    seconds = rng.choice(
        [0, 0, 0.000001, 0.12, 59.999999, 120, 1800, 3600.000001, -3601]
    )
    return NOW - timedelta(
        days=rng.choice([0, 1, 6, 7, 30, 52.9, 61, 90, 100]), seconds=seconds
    )


def _random_ingestion_timestamp(rng):
    if rng.random() < 0.1:
        return rng.choice([None, "None", "", "2025-02-30T00:00:00"])
    return _random_datetime(rng).replace(tzinfo=None).isoformat()


def _generate_events(rng):
    return [
        {
            "event_id": 2**40 + i,
            "track_id": rng.choice(TRACKS),
            **{name: rng.choice(NAMES) for name in ("track_name", "artist", "album")},
            "popularity": rng.choice(POPULARITIES),
            "event_type": rng.choice(EVENT_TYPES),
            "country": rng.choice(COUNTRIES),
            "event_epoch": _random_epoch_with_edge_cases(rng),
            "ingestion_timestamp": _random_ingestion_timestamp(rng),
        }
        for i in range(700)
    ]


def _generate_payloads(rng, events):
    payloads = []
    for event in rng.choices(events, k=200) + _generate_events(rng)[:250]:
        payload = {key: value for key, value in event.items() if rng.random() < 0.95}
        payload.pop("event_epoch", None)
        if event["event_epoch"] is None or math.isfinite(event["event_epoch"]):
            payload["timestamp"] = event["event_epoch"]
        if rng.random() < 0.9:
            payload.pop("ingestion_timestamp", None)
        for key in ("popularity", "timestamp", "Country", "client"):
            if rng.random() < 0.08:
                payload[key] = rng.choice(EDGE_CASE_VALUES)
        if event["event_type"] in ("play", "skip"):
            payload["user_id"] = rng.choice(["u1", "u1", "u1", "U1", "u2", 7, None])
        payloads.append(payload)
    return [
        *payloads,
        {},
        {"track_name": 375},
        {"ingestion_timestamp": None},
        {"timestamp": 1.5},
    ]


def _serialize_with_corruption(rng, document):
    """Serialize ``document`` to JSON, occasionally truncating, corrupting or replacing it."""
    text = json.dumps(document, ensure_ascii=rng.random() < 0.5)
    if rng.random() > 0.15:
        return text
    truncated = text[: rng.randrange(len(text))]
    return rng.choice(
        [
            truncated,
            text[:-1],
            f"[{text}]",
            f"{text} x",
            "null",
            "17",
            "",
            " ",
            "<html>",
        ]
    )


def _generate_messages(rng, payloads):
    values = [_serialize_with_corruption(rng, payload).encode() for payload in payloads]
    values += [
        json.dumps(payloads[0], indent=2).encode(),
        None,
        b"\xff",
        b'{"track_id": "\xe9"}',
    ]
    offsets = dict(zip([0, 1, 5], [3_000_000_000, 16_300, 0]))
    messages = []
    for value in _with_duplicates(rng, values):
        partition = rng.choice(list(offsets))
        offsets[partition] += rng.choice([1] * 8 + [2, 40_000])
        messages.append(
            {
                "msg_partition": partition,
                "msg_offset": offsets[partition],
                "topic": "events",
                "msg_value": value,
                "logged_at": _random_datetime(rng),
            }
        )
    return messages


def _generate_archive_lines(rng, payloads):
    documents = [
        {**payload, "ingestion_timestamp": _random_ingestion_timestamp(rng)}
        for payload in payloads[:150]
    ]
    lines = _with_duplicates(
        rng,
        [
            _serialize_with_corruption(rng, document)
            for document in documents + payloads[-20:]
        ],
    )
    return [
        {
            "file_name": f"part-{rng.randrange(9)}.json",
            "line_number": line_number,
            "line_text": line,
        }
        for line_number, line in enumerate(lines, 1)
    ]


def _generate_track(rng):
    artists = [
        {"id": f"artist-{rng.randrange(400)}", "name": rng.choice(NAMES)}
        for _ in range(3)
    ]
    track = {
        "id": rng.choice(TRACKS),
        "name": rng.choice(NAMES),
        "artists": rng.choice(
            [artists[:1]] * 5 + [artists, artists[:2], artists[:1] * 2, [], [None]]
        ),
        "album": {"name": rng.choice(NAMES)},
        "popularity": rng.choice(POPULARITIES),
    }
    return {key: value for key, value in track.items() if rng.random() < 0.93}


def _generate_responses(rng):
    def generate_tracks():
        return [
            _generate_track(rng) if rng.random() < 0.9 else None
            for _ in range(rng.randrange(7))
        ]

    def make_response(body):
        body = rng.choice([body] * 12 + [{}, {"tracks": 3, "albums": [], "items": {}}])
        return {
            "http_status": rng.choice([200] * 9 + [203, 429, 500, None]),
            "fetched_epoch": rng.choice(
                [_random_epoch(rng)] * 9 + [0.0, END_EPOCH * 1000]
            ),
            "body": (
                _serialize_with_corruption(rng, body) if rng.random() < 0.97 else None
            ),
        }

    responses, lookups = [], []
    for request_id in range(160):
        albums = [
            {"id": rng.choice(["x", "X", "y", None, f"own-{request_id}"]), "name": name}
            for name in NAMES[3:]
        ]
        feed, body = rng.choice(
            [
                ("recommendations", {"tracks": generate_tracks()}),
                ("search", {"tracks": {"items": generate_tracks()}}),
                ("new_releases", {"albums": {"items": [*albums, None]}}),
            ]
        )
        responses.append(
            {
                "request_id": request_id,
                "feed": feed if rng.random() < 0.95 else "podcasts",
                "country": rng.choice(COUNTRIES),
                "search_term": rng.choice(
                    ["pop", " POP ", "Épica", "épica", "epica", "a  b", "", None]
                ),
                "genre": rng.choice(["rock", "Rock", "trap", None]),
                **make_response(body),
            }
        )
        for album in rng.choices(albums, k=4 if feed == "new_releases" else 0):
            key = {
                "lookup_id": len(lookups),
                "request_id": request_id,
                "album_id": album["id"] or "z",
            }
            lookups.append({**key, **make_response({"items": generate_tracks()})})
    rng.shuffle(lookups)
    return responses, lookups


def _generate_predictions(rng):
    def generate_features():
        return {
            "hour_of_day": rng.choice([0, 23, None]),
            "event_type_search_result": rng.choice([0, 1, 2, None]),
            "country": rng.choice(
                ["country_CO", "country_ES", "country_MX", "country_US", "US", None]
            ),
        }

    return [
        {
            "prediction_id": prediction_id,
            "predicted_epoch": _random_epoch_with_edge_cases(rng),
            "features": generate_features() if rng.random() < 0.9 else None,
            "prediction": rng.choice(
                ["low", "medium", "high"] * 3 + ["unknown", "Low", "Baja", None]
            ),
            "track_id": rng.choice([*TRACKS, "unheard"]),
            "model_version": rng.choice(["v1", "v2", "v10", None]),
        }
        for prediction_id in range(300)
    ]


def _generate_requests(rng):
    flags = (
        "event_type_search_result",
        "country_co",
        "country_es",
        "country_mx",
        "country_us",
    )
    return [
        {
            "instance_id": instance_id,
            "requested_epoch": rng.choice(
                [_random_epoch(rng)] * 5 + [END_EPOCH - 3 * DAY, 0.0, END_EPOCH * 1000]
            ),
            "track_id": rng.choice(TRACKS),
            "hour_of_day": rng.choice(
                [0.0, 5.0, 23.0] * 5 + [-1.0, 13.5, 24.0, math.nan, 1e30, None]
            ),
            **{flag: rng.choice([0] * 30 + [1] * 8 + [2, None]) for flag in flags},
        }
        for instance_id in range(200)
    ]


def _answers(rng, events):
    event_ids = [event["event_id"] for event in events[:120]] + [-1]
    return [
        {"event_id": event_id, "run_id": run_id, "predicted_class": rng.choice(classes)}
        for run_id, classes in {
            "a": [0, 1, 2, 3, None],
            "B": [0, 1],
            "c": [-1],
            "d": [None],
        }.items()
        for event_id in rng.sample(event_ids, 100)
    ]


def _generate_model_history(rng):
    scores = [0.6, 0.65, 0.75, 0.9, 0.9, 0.599, 0.649, 0.749, math.nan, math.inf, None]
    versions = ["v1", "v2", "v10"]
    runs = [
        {
            "run_id": rng.choice(["manual", "20250101_000000", "Z"]),
            "run_time": rng.choice([_random_datetime(rng)] * 9 + [None]),
            "accuracy": rng.choice(scores),
            "f1_score": rng.choice(scores),
            "model_version": rng.choice([*versions, None]),
        }
        for _ in range(50)
    ]
    calls = [
        {
            "call_id": call_id,
            "called_at": _random_datetime(rng)
            + timedelta(days=rng.choice([0, 0, 0, -400, 400])),
            "force_arg": rng.choice(
                [None] * 5 + ["true", "TRUE", " true", "true\n", "1", ""]
            ),
            "threshold": rng.choice([None, None, 0.65, 1.5, math.nan]),
        }
        for call_id in range(120)
    ]
    deployments = [
        {
            "deployment_id": deployment_id,
            "deployed_at": _random_datetime(rng),
            "model_version": rng.choice(versions),
        }
        for deployment_id in range(12)
    ]
    return {
        "model_metrics": _with_duplicates(rng, runs),
        "retrain_calls": calls,
        "manual_deployments": deployments,
    }
