"""A small dataset of edge cases. All names and corrupted text are synthetic."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from playtally import schemas
from tests.support import arrow_table, at

SCHEMAS = {
    "plays": schemas.PLAYS_SCHEMA,
    "songs": schemas.SONGS_SCHEMA,
    "users": schemas.USERS_SCHEMA,
    "play_files": schemas.RAW_FILES_SCHEMA,
    "song_files": schemas.RAW_FILES_SCHEMA,
    "user_files": schemas.RAW_FILES_SCHEMA,
    "crew_responses": schemas.CREW_RESPONSES_SCHEMA,
}

# These characters sort in opposite orders by code point and by UTF-16 code unit.
WIDE = "\N{FULLWIDTH LATIN SMALL LETTER A}"
EMOJI = "\N{GUITAR}"
BIG_ID = 2**62

SONGS = [
    (1, "tA", "Ann", "One", "Alpha", 10, 100_000, "pop"),
    (1, "tA", "Ann", "One", "Alpha", 10, 100_000, "pop"),
    (2, "tB", "Bo;Cy", "Two", "Beta", 50, 200_000, "pop"),
    (3, "tB", " Cy ;Bo;;Bo", "Two", "Beta!", 55, 3_600_000, "rock"),
    (None, "tC", None, None, None, None, None, "jazz"),
    (5, "tD", "Cy;Dee", "", "", 70, 86_400_000, None),
    (6, "tE", "Eve", "Five", "Echo", 90, 500_000, "folk"),
    (7, "ta", " ANN ", "One", "alpha ", -1, 0, "Pop"),
    (8, "", "ann", "Other", 'Line\r\nbreak, "quoted" \\', 255, 100_000, "pop "),
    (9, WIDE, WIDE, "One", "Long" * 2000, 3, -5, EMOJI),
    (10, EMOJI, f"{EMOJI};{WIDE}", "One", "NA", 3, 86_400_001, WIDE),
    (11, EMOJI, "", "One", "NA", 4, 9 * 10**17, ""),
    (12, None, "Dee;Fay", "Lost", "Lost", 1, 1000, "pop"),
    (13, "t'F", "Ann", "One", "Gamma", 1, 1, "rock"),
    (None, None, None, None, None, None, None, None),
]

USERS = [
    (1, "u1", 20, "Velmoria", "2025-03-03"),
    (1, "u1", 20, "Velmoria", "2025-03-03"),
    (2, "u2", 119, "Ostrenk", "2025-03-19 10:00:00"),
    (2, None, 120, "Velmoria", "2025-03-23"),
    (3, " u3 ", -1, None, "2025-02-30"),
    (4, "", 0, "", "1899-12-31"),
    (5, "idle", None, "NA", "2025-03-04"),
    (-7, "negative", 39, "OSTRENK", " 2025-03-01"),
    (BIG_ID, EMOJI * 3000, 40, EMOJI, "2025-3-1"),
    (0, "zero", 9, WIDE, "1900-01-01x"),
    (None, "nobody", 30, "Velmoria", "2024-01-01"),
    (None, None, None, None, None),
]


def _build_plays() -> list[tuple]:
    rng = random.Random(7)
    user_ids = [1, 1, 1, 2, 2, 3, 4, 0, -7, BIG_ID, 99, None]
    track_ids = [
        "tA",
        "tA",
        "tB",
        "tC",
        "tD",
        "ta",
        "",
        WIDE,
        EMOJI,
        "t'F",
        "tA ",
        "unknown",
        None,
    ]
    gaps = [
        0,
        0,
        0.000001,
        49.999999,
        50,
        100,
        1799.999999,
        1800,
        1800,
        1800.000001,
        3600,
    ]
    # The second start time is just before a DST gap in the test session's time zone.
    start_times = [
        "03-03 00:00",
        "03-09 01:30",
        "03-10 23:00",
        "03-11 12:00",
        "03-16 23:30",
    ]
    start_times += [
        "03-17 05:30",
        "03-23 22:00",
        "03-31 23:30",
        "04-06 23:00",
        "04-09 06:00",
    ]
    rows = []
    for _ in range(90):
        user_id = rng.choice(user_ids)
        listen_time = at(f"2025-{rng.choice(start_times)}")
        for _ in range(rng.randrange(1, 12)):
            play = (
                user_id,
                rng.choice(track_ids),
                listen_time if rng.random() > 0.04 else None,
            )
            for _ in range(rng.choice([1, 1, 1, 2])):
                arrival_time = listen_time + timedelta(
                    days=rng.choice([-1, 0, 0, 0, 1, 20])
                )
                rows.append(
                    (*play, rng.choice(["a.csv", "B.csv", WIDE, EMOJI]), arrival_time)
                )
            listen_time += timedelta(seconds=rng.choice(gaps))
    return rows


EARLY = at("2025-03-23 23:59:59")
LATE = at("2025-03-24 00:00:00")
_HEADER = "user_id,track_id,listen_time\n"
_PLAIN_CSV = _HEADER + "1,tA,2025-03-09 02:30:00\n2,tB,2025-03-09T02:00:00.5Z\n2,tB,\n"

PLAY_FILES = [
    ("plain.csv", EARLY, _PLAIN_CSV),
    ("plain (resent) 100%+#[1].csv", LATE, _PLAIN_CSV),
    ("web/plain.csv", EARLY, _PLAIN_CSV),
    ("archive/plain.csv", EARLY, _HEADER + "3,tC,2025-03-01 10:00:00\n"),
    ("archived-app/k=v/a.csv", LATE, "track_id,user_id\ntD,1.0\ntA,-7\n"),
    ("empty.csv", EARLY, ""),
    ("web/empty.csv", LATE, ""),
    ("mark.csv", EARLY, "\N{BYTE ORDER MARK}\n\r\n"),
    ("header.csv", LATE, _HEADER.strip()),
    (
        f"windows {EMOJI}.csv",
        LATE,
        '\N{BYTE ORDER MARK}"listen_time",device,user_id,track_id\r\n\r\n'
        '2025-03-04T23:59:59.123456+02:00,"say ""hi"",\r\n\r\nthere",1,tA\r\n'
        '"2025-03-05 00:00:00-11:30", back\\slash ,"2","tB"\r\n'
        'NA,"",<NA>,#N/A N/A\r\n,,,\r\n""\r\n2025-03-05 01:00:00,lone\rreturn,4,ta',
    ),
    (
        "bad.csv",
        EARLY,
        "\n"
        + _HEADER
        + _HEADER
        + "1,tA,2025-03-04 10:00:00,\n 1,tA,junk\n1.5,tA,\n+1,tA,\n"
        "1234567890123456789,tA,\n1,tA,2025-02-30 10:00:00\n1,tA,2025-03-04 24:00:00\n"
        "1,tA,2025-03-04\n1,tA,2025-03-04 10:00:00.1234567\n1,tA,2025-03-04 10:00:60\n"
        '"1\n",tA,\n \n1\n1,tA,2025-03-04 10:00:00\n',
    ),
]

SONG_FILES = [
    (
        "songs/b.csv",
        EARLY,
        "id,track_id,artists,album_name,track_name,popularity,duration_ms,track_genre\n"
        "40,tA,Ann,One,Alpha,10,100000.0,pop\n2,tB,Bo;Cy,Two,Beta,51,200000,pop\n"
        '4,tC,NA,,None,,,jazz\n5,tD," Dee, \\""D""\\ ","a\r\nb\nc\rd",#1 ,70,4\n'
        "6,tE,Eve,Five,Echo,high,3:20,folk\n7,tE,Eve,Five,Echo,1,1,folk,\n8,,Nobody\n",
    ),
    (
        "songs/B.csv",
        LATE,
        "track_id,tempo,track_genre,artists,Index\n"
        'tA,120.5,rock,,x\ntA,90,rock,,x\nta,,"r\r",ANN\n',
    ),
    ("songs/none.csv", LATE, "track_id,unused\n"),
]

USER_FILES = [
    (
        "users/1.csv",
        EARLY,
        "user_id,user_name,user_age,user_country,created_at\n1,u1,20,Velmoria,2025-03-03\n"
        "2,first,1,NA,x\n3,u3,thirty,,\n,nobody,1,,\n8,new,8.0,Ostrenk,2025-03-04 10:00:00\n",
    ),
    (
        "users/2.csv",
        EARLY,
        "tier,user_id,user_name\ngold,2,second\ngold,2,third\n,4\n,-7,\n",
    ),
]

_PEOPLE = '[{"craft": "Skiff", "name": " Zo\\u00eb "}, {"name": null, "craft": "Tug", "x": 1}, {}]'
CREW_BODIES = [
    f'{{"number": 2, "people": {_PEOPLE}, "message": {{"a": [1]}}}}',
    f' {{"people": {_PEOPLE}, "number": -9223372036854775808}}\n',
    '{"number": 0, "people": []}',
    '{"number": 9223372036854775808, "people": []}',
    '{"number": 2.0, "people": []}',
    '{"number": "2", "people": []}',
    '{"number": "", "people": []}',
    '{"number": true, "people": []}',
    '{"number": null, "people": []}',
    '{"Number": 2, "people": []}',
    '{"number": 2}',
    '{"number": 2, "people": null}',
    '{"number": 2, "people": ""}',
    '{"number": 2, "people": {"craft": "Skiff", "name": "Solo"}}',
    '{"number": 2, "people": [{"craft": "Skiff", "name": "Solo"}, null]}',
    '{"number": 2, "people": [{"craft": "Skiff", "name": "Solo"}, "text"]}',
    '{"number": 2, "people": [[]]}',
    '{"number": 2, "people": []} trailing',
    '{"number": 2, "people": []}]} trailing',
    '{"number": 2, "people": []}, {"number": 3, "people": []}',
    '{"number": 2, "people": [], "message": "cut',
    "{'number': 2, 'people': []}",
    '[{"number": 2, "people": []}]',
    "<html>Try again</html>",
    "null",
    "",
    None,
]
CREW_RESPONSES = [(i, EARLY, 200, body) for i, body in enumerate(CREW_BODIES)] + [
    (100 + i, EARLY, status, CREW_BODIES[0])
    for i, status in enumerate([399, 400, None])
]

ROWS = {
    "plays": _build_plays(),
    "songs": SONGS,
    "users": USERS,
    "play_files": PLAY_FILES,
    "song_files": SONG_FILES,
    "user_files": USER_FILES,
    "crew_responses": CREW_RESPONSES,
}


def write_dataset(data_dir: Path, **rows: list[tuple]) -> str:
    """Write a dataset directory. Tables omitted from `rows` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, rows.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
