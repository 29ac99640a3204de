"""A small social network covering the edge cases the schemas allow. All names, texts and malformed lines are synthetic.

The data is skewed: one user accounts for a third of each table. It includes minimum and maximum 64-bit IDs, tied and
negative scores, timestamps on window boundaries, and nulls and duplicates wherever they are allowed.
"""

import random
from datetime import timedelta
from itertools import pairwise

from tests.support import make_timestamp

HUB, VIRAL_POST = 7, 17
EXTREME_IDS = [-3, -4, 2**53 + 1, 2**53 + 2, 2**63 - 1, -(2**63)]
COMMUNITIES = [
    list(range(10)),
    list(range(10, 20)),
    list(range(20, 28)) + EXTREME_IDS[:3],
    [30, 31, 32, *EXTREME_IDS[3:]],
]
MEMBERS = [member for community in COMMUNITIES for member in community]
CHAIN = list(range(100, 109))
RING = [120, 121, 122, 123]
FANS = list(range(200, 230))
LONERS = [300, 301]

TEXTS = [
    None,
    "",
    " ",
    "  padded  ",
    "Ann Example",
    'with "quotes", and commas',
    "two\nlines",
    "carriage\r\nreturn\r",
    "back\\slash\\",
    '"',
    '""',
    "\\N",
    "null",
    "#hash",
    "ßtraße",
    "ıi",
    "école",
    "😀😀😀",
    "tab\tand\x00nul",
    "long " * 2_000,
]

_IDS = [
    "1",
    "1",
    '"2"',
    "-5",
    "007",
    " 3",
    "4.0",
    "",
    '""',
    "n/a",
    "+6",
    "٣",
    str(2**63 - 1),
    str(2**63),
    "-",
]
_FIELDS = [
    "Ann",
    "",
    '""',
    '"a,b"',
    '"say ""hi"""',
    '""""',
    " x ",
    "a\\",
    '"a\\"',
    'a"b',
    '"torn',
    '"a"b',
    "é" * 9_000,
]
_TIMES = [
    "2025-06-01 10:00:00",
    '"2024-02-29 23:59:59"',
    "",
    "2025-02-29 10:00:00",
    "2025-06-01 24:00:00",
]
_TIMES += [
    "2025-06-01 23:59:60",
    "2025-6-1 10:00:00",
    "2025-06-01T10:00:00",
    "2025-06-01 10:00:00 ",
]
_TIMES += ["1500-03-01 00:00:00"]
_JSON_IDS = [
    "1",
    "2",
    "7",
    "-3",
    "999",
    '"8"',
    '"-9"',
    '" 8"',
    "1.0",
    "1e2",
    "null",
    "true",
    "[1]",
    '{"k": 1, "k": 2}',
]
_JSON_IDS += [str(2**63 - 1), str(2**63), f'"{2**63}"', "07", "NaN"]
_JSON_LABELS = [
    '"control"',
    '""',
    '" Click "',
    '"a\\"b\\u00e9"',
    f'"{"😀" * 50}"',
    f'"{"x" * 51}"',
]
_JSON_LABELS += ["9", "null", '["a"]']


def _json_variants(body: str, key: str) -> list[str]:
    """Return a valid JSON object along with edge-case and malformed variants."""
    valid_json = f"{{{body}}}"
    return [
        *(
            valid_json + suffix
            for suffix in ("", " ", " x", ",", "]", "}", valid_json, "," + valid_json)
        ),
        *(
            f"{{{body}, {extra}}}"
            for extra in (
                f'"{key}": 3',
                f'"{key}": null',
                '"_end": 1',
                f'"in": {{"{key}": 4}}',
            )
        ),
        f'{{"{key}": "bad", {body}}}',
        f"{{{body},}}",
        f"[{valid_json}]",
        valid_json[:-4],
        valid_json.upper(),
        valid_json.replace('"', "'"),
        *("", " ", "null", "{}", "5"),
    ]


def _raw_lines() -> list[tuple]:
    request = '"user_id": {}, "recommended_user_id": 2, "experiment_variant": {}, "interaction_type": "click"'
    users_header = "user_id,name,username,email"
    posts_header = "post_id,user_id,content,created_at"
    files = {
        ("users", "u1.csv"): [
            users_header,
            *(f"{i},A,b,c" for i in _IDS),
            "",
            users_header,
            "1,a,b",
            "1,a,b,c,",
            ",,,",
        ],
        ("users", "u2.csv"): [
            users_header,
            *(f"{n},{text},{text}," for n, text in enumerate(_FIELDS, 40)),
            *["7,a,b,c"] * 40,
        ],
        ("users", "u3.csv"): ['"torn,header', "60,a,b,c"],
        ("users", "u4.csv"): ["", "61,a,b,c"],
        ("connections", "c1.csv"): [
            "user_a,user_b",
            *(f"{i},1" for i in _IDS),
            "1,",
            "1",
            "1,2,3",
            " ",
            '"1,2',
        ],
        ("connections", "c2.csv"): ['"user,a",', "1.5,2", f"3,{2**64}", "x"],
        ("connections", "c3.csv"): ["user_a,user_b"],
        ("posts", "p1.csv"): [
            posts_header,
            *(f"{n},{i},a," for n, i in enumerate(_IDS)),
            *(f"{i},1,a,bad" for i in _IDS),
        ],
        ("posts", "p2.csv"): [
            posts_header,
            *(f"{n},,text,{time}" for n, time in enumerate(_TIMES)),
        ],
        ("posts", "p3.csv"): [posts_header, "50,1,,2025-06-01 10:00:00", "51,2,,"],
        ("edges", "e1.json"): [f'{{"user_a": {i}, "user_b": 5}}' for i in _JSON_IDS],
        ("edges", "e2.json"): _json_variants('"user_a": 1, "user_b": 2', "user_a"),
        ("engagements", "g1.json"): [
            f"{{{request.format(i, _JSON_LABELS[0])}}}" for i in _JSON_IDS
        ],
        ("engagements", "g2.json"): [
            f"{{{request.format(1, label)}}}" for label in _JSON_LABELS
        ],
        ("engagements", "g3.json"): _json_variants(
            request.format(1, _JSON_LABELS[0]), "user_id"
        ),
    }
    lines = [
        (*file, line_no, line)
        for file, texts in files.items()
        for line_no, line in enumerate(texts, 1)
    ]
    return [(3 * index, *line) for index, line in enumerate(lines)]


def _generate_connections(rng: random.Random) -> list[tuple]:
    community_edges = [
        (a, b)
        for community in COMMUNITIES
        for a in community
        for b in community
        if rng.random() < 0.45
    ]
    hub_edges = [(follower, HUB) for follower in FANS + MEMBERS[::2]] + [
        (HUB, other) for other in FANS[::2] + MEMBERS[1::3]
    ]
    sparse_edges = [
        *pairwise([*CHAIN, 3]),
        *pairwise([*RING, RING[0]]),
        (130, 130),
        (131, 132),
        (201, 12),
        (203, 12),
    ]
    return (
        community_edges
        + hub_edges
        + sparse_edges
        + community_edges[::9]
        + [(200, HUB)] * 30
        + [(None, 1), (2, None), (None, None), (400, None)]
    )


def build_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(5)
    user_ids = MEMBERS + CHAIN + RING + FANS + LONERS

    def random_user_id() -> int | None:
        return (
            HUB
            if rng.random() < 1 / 3
            else rng.choice([*MEMBERS, *MEMBERS[:6] * 3, None, 999])
        )

    def random_timestamp(first_day: int):
        timestamp = make_timestamp(
            rng.randint(first_day, 30),
            rng.choice([0, 11, 12, 23]),
            rng.choice([0, 0, 30, 60]),
        )
        return (
            None
            if rng.random() < 0.04
            else timestamp + timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))
        )

    def random_score() -> float | None:
        edge_case_scores = [
            None,
            0.0,
            -0.0,
            0.5,
            0.5,
            0.00005,
            -0.00001,
            -1.25,
            1e-7,
            12345678.9,
        ]
        return rng.choice(edge_case_scores + [rng.random()] * 6)

    arms = (
        ["control"] * 6
        + ["treatment"] * 6
        + [None, "", "Control", "treatment ", "～", "😀"]
    )
    engagement_types = ["impression"] * 7 + ["click"] * 4 + ["dismiss", "Click", None]
    interaction_types = (
        ["like"] * 4 + ["comment", "share"] * 2 + ["Like", "save", "", None]
    )
    post_ids = [*range(60), 2**63 - 1, -(2**63)]
    interactions = [
        (
            random_user_id(),
            rng.choice([*post_ids, None, 777, *[VIRAL_POST] * 32]),
            rng.choice(interaction_types),
            random_timestamp(29),
        )
        for _ in range(400)
    ]
    pairs = {
        (random_user_id() or 0, rng.choice([*user_ids, 998])) for _ in range(300)
    } | {(1, 1), (HUB, HUB), (2, HUB)}
    return {
        "users": [
            (i, TEXTS[n % len(TEXTS)], rng.choice(TEXTS), rng.choice(TEXTS))
            for n, i in enumerate(user_ids[2:])
        ],
        "connections": _generate_connections(rng),
        "posts": [
            (i, random_user_id(), rng.choice(TEXTS), random_timestamp(-40))
            for i in post_ids
        ]
        + [(70, 3, "soon", make_timestamp(31))],
        "post_interactions": [
            *interactions,
            *interactions[::10],
            (1, 2, "like", make_timestamp(-40)),
            (3, 2, "share", make_timestamp(1, microseconds=-1)),
        ],
        "engagements": [
            (
                key,
                random_user_id(),
                rng.choice([HUB, HUB, 1, 2, None]),
                rng.choice(arms),
                rng.choice(engagement_types),
                random_timestamp(28),
            )
            for key in range(-9, 991, 2)
        ]
        + [(2_000, 1, 2, "only clicks", "click", make_timestamp(29))],
        "edge_events": [
            (
                f"{rng.getrandbits(128):032x}",
                random_timestamp(28) or make_timestamp(30),
                random_user_id(),
                random_user_id(),
            )
            for _ in range(90)
        ],
        "serving_users": [
            (
                i,
                TEXTS[n % len(TEXTS)],
                rng.choice(TEXTS),
                None if i in CHAIN else random_score(),
            )
            for n, i in enumerate([*user_ids[:5], *user_ids[6:-1], 500])
        ],
        "serving_recommendations": [(*pair, random_score()) for pair in sorted(pairs)],
        "raw_lines": _raw_lines(),
        "weight_files": [
            (
                n,
                text,
                rng.choice(
                    [
                        None,
                        '{\n"w_recency": -1e-2,\n"w_activity": "0.3", "w_mutual": true}',
                    ]
                ),
            )
            for n, text in enumerate(
                _json_variants('"w_mutual": 0.25, "w_influence": 0', "w_mutual")
            )
        ],
        "weight_trials": [
            (4, 0.5, 0.3, 0.1, 0.1),
            (2**40, 1.0, 0.0, 0.0, 0.0),
            (9, 1.0, 0.0, 0.0, 0.0),
            (5, 0.1, -0.4, 0.2, 0.3),
        ],
    }
