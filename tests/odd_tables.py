"""Generate a small edge-case dataset in which one hot key accounts for a third of each table.

All data is synthetic, and the malformed lines and invalid values are intentional.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tallymark.sources.tables import SCHEMAS, table_path
from tests.helpers import make_arrow_table

# The last two IDs sort differently in code point order and UTF-16 order.
EDGE_CASE_IDS = [
    "",
    " 7",
    "*",
    "9",
    "10",
    "A",
    "a",
    'q"\\',
    "\u00e9",
    "e\u0301",
    "\uff21",
    "\U0001f3c6",
]
WORDS = [
    *EDGE_CASE_IDS[2:],
    "the",
    "The",
    "of",
    "a,b",
    "x;y",
    "t\tab",
    "n\u00a0b",
    *"bcdfghjklmnp",
]


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write each table to ``data_dir`` as Parquet and return the directory path."""
    data_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), table_path(str(data_dir), name)
        )
    return str(data_dir)


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Return each table's rows in random order, keyed by table name."""
    rng = random.Random(seed)
    headlines = _add_sequence_numbers(_make_headlines(rng))
    ids = [None, -1, *[row[0] for row in headlines]]
    phrases = [None, "", "b", "b c", "b c", "aaa", "B C D", "\U0001f3c6\U0001f3c6 the"]
    stopwords = ["the", " of\tp  n ", "", "the", "B", "m\x0bl\x0ck"]
    tables = {
        "checkins": _add_sequence_numbers(_make_checkins(rng)),
        "checkin_lines": _make_line_rows(_make_checkin_lines(rng)),
        "headlines": headlines,
        "headline_lines": _make_line_rows(_make_headline_lines(rng)),
        "stopword_lines": _make_line_rows(stopwords),
        "headline_pairs": _add_sequence_numbers(
            [(_choose_skewed_key(rng, ids[-1], ids), other_id) for other_id in ids * 2]
        ),
        "watch_phrases": _make_line_rows(phrases),
        "token_sets": _make_token_sets(rng),
        "token_set_lines": _add_sequence_numbers(_make_token_set_lines(rng)),
        "grades": _add_sequence_numbers(_make_grades(rng)),
        "grade_lines": _make_line_rows(_make_grade_lines(rng)),
        "transcript_lines": _make_line_rows(_make_transcript_lines(rng)),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _add_sequence_numbers(rows):
    return [(2**32 - 500 + 7 * index, *row) for index, row in enumerate(rows)]


def _make_line_rows(lines):
    return _add_sequence_numbers([(line,) for line in lines])


def _choose_skewed_key(rng, hot_key, other_keys):
    return hot_key if rng.random() < 1 / 3 else rng.choice(other_keys)


def _make_checkins(rng):
    users = [None, *EDGE_CASE_IDS, *[f"u{n}" for n in range(40)]]
    # The first date has a DST gap from 02:00 to 03:00 in the test time zone.
    days = [
        datetime(2023, 3, 12),
        datetime(2022, 12, 31, 20),
        datetime(2023, 9, 30, 21),
    ]
    days += [datetime(2023, 3, 13), datetime(2023, 11, 5), datetime(1969, 12, 31, 22)]
    rows = []
    for _ in range(700):
        user = _choose_skewed_key(rng, "bot", users)
        location = _choose_skewed_key(
            rng, "hub", [None, *EDGE_CASE_IDS, f"rare{rng.randrange(40)}"]
        )
        time = rng.choice(days)
        time += timedelta(minutes=20 * rng.randrange(24), seconds=rng.randrange(2))
        rows.append((user, location, None if rng.random() < 0.03 else time))
    return rows + rng.sample(rows, 60)


def _make_checkin_lines(rng):
    times = [
        "2024-03-10 02:30:00",
        "29/02/2024, 23:59:59",
        "0001-01-01 00:00:00",
        "",
        "2024-1-1",
    ]
    times += ["2023-02-29 10:00:00", "2024-01-01 24:00:00", "2024-01-01 10:00:60"]
    times += ["1/1/2024, 1:1:1", "01/01/2024 10:00:00", "2024-01-01 10:00:00.5"]
    times += [
        "0000-01-01 00:00:00",
        " 2024-01-01 10:00:00",
        "2024-01-01 10:00:00\u2028",
    ]
    times += [
        "2024-01-01T10:00:00",
        "10/10/1582, 00:00:00",
        "2024-01-01 10:00:00,extra",
    ]
    users = [*EDGE_CASE_IDS, "new"]
    lines = [
        f"{_choose_skewed_key(rng, 'bot', users)},{rng.choice(EDGE_CASE_IDS)},{time}"
        for time in times * 10
    ]
    return [
        *lines,
        "",
        ",",
        ",,",
        "u1,hub",
        "u1\thub\t2024-01-01 10:00:00",
        "u" * 5000 + ",hub,",
    ]


def _make_text(rng):
    return rng.choice(["", " "]) + rng.choice([" ", " ", "  "]).join(
        rng.choices(WORDS, k=8)
    )


def _make_headlines(rng):
    dates = [
        "20050101",
        "20060230",
        "20061325",
        "20070126",
        "2007-01-02",
        "2007",
        "20090331",
    ]
    dates += [
        "00010101",
        None,
        "",
        "undated",
        "205",
        "\u0662\u0660\u0660\u06650101",
        "20050101\n",
    ]
    texts = [_make_text(rng) for _ in range(60)]
    texts += [f"{text} own{rng.randrange(30)}" for text in texts]
    texts += [None, "", "b", "the of", "aaaa", "\U0001f3c6\U0001f3c6\U0001f3c6", "b\nc"]
    rows = [
        (rng.choice(dates), _choose_skewed_key(rng, "b c d f g", texts))
        for _ in range(260)
    ]
    long_text = " ".join(f"w{n}" for n in range(80))
    return [*rows, ("20100101", "the of"), ("20110101", None), ("20120105", long_text)]


def _make_headline_lines(rng):
    dates = [
        "20050101",
        "2006",
        "2007-01-02",
        "20240229",
        "00010101",
        "date",
        "200",
        " 20050101",
    ]
    lines = [
        f"{rng.choice(dates)},{_choose_skewed_key(rng, 'b c d', [_make_text(rng)])} y{n % 9}"
        for n in range(90)
    ]
    return [*lines, "", "20130101 no comma", "20140101,", "20150101,the of", "200,5 b"]


def _make_token_lists(rng, count):
    vocabulary = ["07", "7", "a-b,c;d", *EDGE_CASE_IDS[2:], *map(str, range(100, 130))]
    templates = [random.Random(n).sample(vocabulary, 1 + n % 12) for n in range(24)]
    token_lists = []
    for _ in range(count):
        sampled_tokens = [
            token for token in rng.choice(templates) if rng.random() < 0.85
        ]
        tokens = _choose_skewed_key(
            rng,
            templates[5],
            [sampled_tokens + rng.choices(vocabulary, k=rng.randrange(3))],
        )
        token_lists.append(rng.sample(tokens, len(tokens)))
    return token_lists


def _make_token_sets(rng):
    token_lists = _make_token_lists(rng, 200) + [
        None,
        [],
        [None],
        ["7", None, "7"],
        [""],
        ["a b"],
        ["a", "b"],
    ]
    rows = [
        (2**33 * (n % 2) + n, rng.choice([1, 2]), tokens)
        for n, tokens in enumerate(token_lists)
    ]
    rows += [(rid, 3 - side, tokens) for rid, side, tokens in rows[-12:]]
    return rows + rng.sample(rows, 25)


def _make_token_set_lines(rng):
    separators = [" ", "\t", "  "]
    lines = [
        rng.choice(separators).join(
            [str(rng.randrange(90)).zfill(rng.randrange(4)), *tokens, ""]
        )
        for tokens in _make_token_lists(rng, 140)
    ]
    lines += ["", "  ", "x 7", "-3 7", "1" * 19 + " 7", "1" * 18 + " 7"]
    lines += ["2", " 4\x0b7", "5x 7", "6 "]
    return [(line, rng.choice([1, 2])) for line in lines]


def _make_enrolment(rng):
    students = ["", "S1", "s\t2", *[f"s{n}" for n in range(30)]]
    return rng.choice(students), _choose_skewed_key(
        rng, "CORE", ["core", "", "\u00e9", 'c"1', "c2", "c3", "c4"]
    )


def _make_grades(rng):
    grades = [
        None,
        float("nan"),
        float("inf"),
        float("-inf"),
        -1.0,
        0.0,
        9.0,
        90.0,
        90.0,
        100.0,
    ]
    rows = [
        (*_make_enrolment(rng), rng.choice([*grades, rng.uniform(0, 100)]))
        for _ in range(400)
    ]
    rows += [(None, "CORE", 99.0), ("s1", None, 50.0)]
    rows += [("s1", "unmarked", None), ("s2", "solo", 7.5)]
    return rows + rng.sample(rows, 30)


def _make_grade_text(rng):
    grades = ["9", "90", "90.0", "100", "-1", "007.50", "0", "-0", "", "NaN", "71%"]
    return rng.choice(
        [*grades, "90", "100", "1e2", "5.", ".5", "+3", "9\u0660", "Infinity"]
    )


def _make_grade_lines(rng):
    lines = [
        " ".join([*_make_enrolment(rng), _make_grade_text(rng)]) for _ in range(300)
    ]
    return [
        *lines,
        "",
        "s1 CORE",
        "s1  CORE 5",
        "s1\tCORE\t5",
        "s1 CORE 55 extra",
        "new fresh 1",
    ]


def _make_transcript_lines(rng):
    lines = []
    for _ in range(50):
        entries = [
            f"{_make_enrolment(rng)[1]},{_make_grade_text(rng)}"
            for _ in range(rng.randrange(8))
        ]
        lines.append(f"{_make_enrolment(rng)[0]}:{';'.join(entries)}")
    return [
        *lines,
        "",
        "no colon,5",
        ":",
        "s1:;;",
        "s2:unmarked; c2,5;c2, 5;c:3,4,extra;",
    ]
