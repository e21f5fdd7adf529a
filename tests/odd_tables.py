"""Small synthetic tables that cover a wide range of edge cases and malformed data."""

import datetime
import random

from tests.helpers import NOON

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
BLANKS = ["", " ", "\t" + NO_BREAK_SPACE]
PLAYERS = ["Asha", "Bo", "Cyr", "Dev", "Éa", "E Lewis"] * 3 + [
    "asha",
    " Bo",
    "Cyr" + NO_BREAK_SPACE,
    *BLANKS,
]
TEAMS = ["Reds", "Blues", "Greens"] * 4 + [
    "Old Reds",
    "Older Reds",
    "Loop A",
    "Loop B",
    "reds",
    "",
]
VENUES = ["Oval", "Oval", "Oval", "Park, East", "oval", " Oval", *BLANKS, None]
DISMISSALS = [
    "caught",
    "bowled",
    " LBW ",
    "stumped",
    "run out",
    "retired hurt",
    "not out",
    *BLANKS,
]
DAY_OFFSETS = (0, 0, 1, 2, 365, 729, 730, 731, 732, 1200, 1200, 1461)
DAYS = [datetime.date(2020, 1, 1) + datetime.timedelta(days) for days in DAY_OFFSETS]
OVERS = [20, 20, 8, 60, 0, -3, 2**31 - 1]
NUMERIC_STRINGS = ["0", "1", "4", "6"] * 6 + [
    "",
    "x",
    "3.9",
    "-2.5",
    "1e1",
    "nan",
    "inf",
    " 2 ",
    "+3",
    "1e30",
    ".5",
    "1d",
]


def make_edge_case_tables(seed):
    """Generate all ten tables as lists of row dictionaries, keyed by table name."""
    rng = random.Random(seed)
    return {
        "match_files": _make_match_files(rng),
        "match_file_drops": _make_file_drops(rng),
        "stored_deliveries": _make_stored_deliveries(rng),
        "stored_matches": [
            {"match_id": str(match_id), **_make_match_attributes(rng)}
            for match_id in range(2, 26)
        ],
        "ball_records": _ball_records(rng),
        "match_sheets": [_make_match_sheet(rng, match_id) for match_id in range(2, 90)],
        "squad_records": _make_squad_records(rng),
        "team_name_map": [
            {"raw_team": raw, "canonical_team": canonical}
            for raw, canonical in [
                ("Older Reds", "Old Reds"),
                ("Old Reds", "Reds"),
                ("Blues", "Blues"),
                ("Loop A", "Loop B"),
                ("Loop B", "Loop A"),
                ("Into the loop", "Loop B"),
            ]
        ],
        "pitch_types": [
            {"pitch_type": name, "description": text}
            for name, text in [("dry", "Dusty"), ("green", None), ("mat", "")]
        ],
        "match_allotments": [
            {
                "match_id": match_id,
                "first_overs": _choice_or_null(rng, OVERS),
                "second_overs": _choice_or_null(rng, OVERS),
            }
            for match_id in range(0, 90, 2)
        ],
    }


def _choice_or_null(rng, choices, null_probability=0.08):
    return None if rng.random() < null_probability else rng.choice(choices)


def _make_file_content(rng):
    def format_csv_field(text):
        return (
            '"' + text.replace('"', '""') + '"'
            if rng.random() < 0.15 or "," in text or '"' in text
            else text
        )

    def make_ball_fields():
        names = rng.choices([*PLAYERS, "Fay, Jr", 'Gus "Gun" Ho'], k=3)
        over_and_ball = rng.choice(
            ["0.1", "7.6", "19.10", "7", ".4", "1.2.3", "", " 3 . 2 ", "-1.x"]
        )
        trailing_fields = [
            rng.choice([""] * 12 + [" ", "1", "caught", "Asha"])
            for _ in range(rng.choice([0, 3, 7, 7, 7, 9, 17]))
        ]
        innings = rng.choice(["1", "2"] * 15 + ["3", "x", "0", " 1", "2.9"])
        fields = [
            rng.choice(["ball"] * 5 + ["\tBALL "]),
            innings,
            over_and_ball,
            "Reds",
            *names,
            *rng.choices(NUMERIC_STRINGS, k=2),
            *trailing_fields,
        ]
        return fields[: rng.choice([1, 8])] if rng.random() < 0.15 else fields

    def make_info_fields():
        details = rng.choice(
            [
                ["venue", rng.choice(["Oval", "Park, East", "Western Oval", *BLANKS])],
                [" Venue ", "Park", " West"],
                [
                    "date",
                    rng.choice(
                        [
                            "2020/01/02",
                            "2020-1-3",
                            "2020/02/30",
                            "2020/01-02",
                            "junk",
                            "",
                            "2020-01-02 10:00",
                        ]
                    ),
                ],
                ["method", rng.choice(["D/L", "dls", "VJD", "DLS_2", ""])],
                ["player", rng.choice(["Reds", "Blues", ""]), rng.choice(PLAYERS)],
                [
                    "registry",
                    rng.choice(["people", "people", "umpires"]),
                    rng.choice(PLAYERS),
                    rng.choice(["a1", "b2", ""]),
                ],
                ["registry", "people", "Asha"],
                [rng.choice(["", "unknown", "Stern"]), "x"],
                [rng.choice(["venue", "DLS"])],
            ]
        )
        return [rng.choice(["info"] * 5 + ["Info" + NO_BREAK_SPACE]), *details]

    def make_other_fields():
        return rng.choice(
            [
                [""],
                [" "],
                ["version", "1.6.0"],
                ["note", "venue", "DLS"],
                ["balls", *"123456789"],
            ]
        )

    factories = rng.choice(
        [
            [
                make_ball_fields,
                make_ball_fields,
                make_ball_fields,
                make_info_fields,
                make_other_fields,
            ],
            [make_ball_fields, make_info_fields, make_info_fields],
            [make_info_fields, make_other_fields],
        ]
    )
    lines = [
        ",".join(map(format_csv_field, rng.choice(factories)()))
        for _ in range(rng.choice([0, 1, 4, 25, 40]))
    ]
    text = rng.choice(["\n", "\r\n", "\r"]).join(lines) + rng.choice(["", "\n"])
    return text.encode(rng.choice(["utf-8"] * 5 + ["utf-8-sig", "latin-1"]))


def _make_match_files(rng):
    files = {f"{match_id}.csv": _make_file_content(rng) for match_id in range(30)}
    longest = max(files.values(), key=len)
    files |= {
        "7 (1).csv": longest,
        "7+b.v2.csv": b"note\n" + longest,
        "8.CSV": longest,
        "8.csv.bak": longest,
        "é.csv": b"",
    }
    return [{"file_name": name, "content": content} for name, content in files.items()]


def _make_file_drops(rng):
    contents = [None, None, b"", *(_make_file_content(rng) for _ in range(8))]
    return [
        {
            "drop_id": drop_id,
            "file_name": rng.choice(
                [f"{match_id}.csv" for match_id in range(16, 32)]
                + ["17.csv"] * 8
                + ["3.tmp"]
            ),
            "issued_at": NOON + datetime.timedelta(hours=rng.randrange(4)),
            "content": rng.choice(contents),
        }
        for drop_id in rng.sample(range(1000), 60)
    ]


def _make_match_attributes(rng):
    flags = {
        flag: rng.random() < 0.2 for flag in ("is_dls", "is_super_over", "is_abandoned")
    }
    return {"venue": rng.choice(VENUES), "date": _choice_or_null(rng, DAYS), **flags}


def _make_stored_deliveries(rng):
    rows = []
    for match_id in range(22):
        attribute_variants = [
            _make_match_attributes(rng) for _ in range(rng.choice([1, 2]))
        ]
        rows += [
            {
                "match_id": str(match_id),
                "innings": rng.choice([1, 1, 1, 2, 2, 3, 0, -1]),
                "over": rng.choice([0, 1, 4, 5, 6, 9, 10, 14, 15, 19, 57]),
                "ball": rng.randrange(3),
                "batsman": rng.choice(PLAYERS),
                "bowler": rng.choice(PLAYERS),
                "runs": rng.choice([0, 0, 1, 2, 4, 6, -3, 100]),
                "wicket": int(rng.random() < 0.2),
                **rng.choice(attribute_variants),
            }
            for _ in range(rng.choice([1, 5, 60, 150]))
        ]
    return rows + rng.choices(rows, k=40)


def _ball_records(rng):
    rows = []
    for match_id in range(50):
        event_time = NOON + datetime.timedelta(hours=rng.randrange(14))
        for ball_seq in sorted(
            rng.sample([*range(-1, 70), 1500, 2**31 - 1], rng.choice([1, 8, 60]))
        ):
            event_time += datetime.timedelta(
                seconds=rng.choice([0, 30, 30, 30, 30.5, -45, 600, 600.000001, 2000])
            )
            striker = _choice_or_null(rng, PLAYERS[:3] * 8 + PLAYERS)
            rows.append(
                {
                    "match_id": match_id,
                    "ball_seq": ball_seq,
                    "innings": _choice_or_null(rng, [1, 2] * 8 + [0, 3, 4, 5]),
                    "over": _choice_or_null(rng, [0, 0, 0, 0, 19, 20]),
                    "ball": _choice_or_null(rng, [0, 1, 2, 3]),
                    "batting_team": _choice_or_null(rng, TEAMS),
                    "striker": striker,
                    "non_striker": _choice_or_null(rng, PLAYERS),
                    "bowler": _choice_or_null(rng, ["Bo"] * 30 + PLAYERS),
                    "runs_off_bat": _choice_or_null(
                        rng, [0] if match_id % 5 == 0 else [0, 0, 1, 4, 6, 6, 44, -1]
                    ),
                    "extras": _choice_or_null(rng, [0, 0, 0, 0, 1, -1]),
                    **{
                        extra_type: _choice_or_null(rng, [0, 1], 0.92)
                        for extra_type in (
                            "wides",
                            "noballs",
                            "byes",
                            "legbyes",
                            "penalty",
                        )
                    },
                    "wicket_type": _choice_or_null(rng, DISMISSALS, 0.4),
                    "player_dismissed": _choice_or_null(rng, [striker] * 20 + PLAYERS),
                    "bowled_at": _choice_or_null(rng, [event_time]),
                    "received_at": event_time
                    + datetime.timedelta(
                        seconds=rng.choice([2, 60, 60.5, 3600, 3601, -0.5, 200_000])
                    ),
                }
            )
    rows += rng.choices(rows, k=60)
    rng.shuffle(rows)
    return rows


def _make_match_sheet(rng, match_id):
    teams = [_choice_or_null(rng, TEAMS, 0.04) for _ in range(2)]
    return {
        "match_id": match_id,
        "competition": _choice_or_null(rng, ["Cup", "Cup", "Shield"]),
        "season": _choice_or_null(rng, ["2020", "2020/21"]),
        "match_date": _choice_or_null(rng, DAYS),
        "venue": rng.choice(VENUES),
        "pitch_type": _choice_or_null(rng, ["dry", " DRY\t", "green", "tacky", ""]),
        "team1": teams[0],
        "team2": teams[1],
        "toss_winner": _choice_or_null(rng, [*teams, *teams, "Nobody"]),
        "toss_decision": _choice_or_null(rng, ["bat", "field", "field", "Bat"]),
        "winner": _choice_or_null(rng, teams * 5 + ["", "Old Reds"], 0.2),
        "outcome": _choice_or_null(rng, ["tie", "no result"], 0.6),
        "method": _choice_or_null(rng, ["D/L", "DLS", " "], 0.7),
    }


def _make_squad_records(rng):
    people = [
        (f"id{index}", rng.choice([f"Name {index}", f"Name {index}", *PLAYERS[-8:]]))
        for index in range(25)
    ]
    people += [
        ("id3", " name 4"),
        ("id4", "NAME 4"),
        (None, "Asha"),
        ("id9", None),
        *((f"id{name}", name) for name in PLAYERS[:4]),
    ]
    return [
        {
            "match_id": rng.randrange(30),
            "team": _choice_or_null(rng, TEAMS),
            "player": player,
            "person_id": person_id,
        }
        for person_id, player in rng.choices(people, k=600)
    ]
