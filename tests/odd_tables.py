"""A small synthetic dataset of edge-case rows for tests."""

import random
from pathlib import Path

from tests.support import write_table

HOT_USER = 77
# Covers null vs. 0, IDs that collide in their low 32 bits, and the int64 bounds.
EDGE_CASE_IDS = [None, 0, -1, 5, 5 + 2**32, 2**63 - 1, -(2**63)]
EDGE_CASE_TIMESTAMPS = [None, -1, 0, 946_684_799, 946_684_800, 2**31 - 1, -(2**31)]
HALF_STEPS = [step / 2 for step in range(1, 11)]

TITLES = [
    "Red Ring (1995)",
    "Red Ring (1995)",
    "Old Gear (Alte Rad) (1962)",
    "Long Run (2007-2009)",
    "Open Run (2007-)",
    "Wide Run (1983 - 1985)",
    "Roomy ( 1988 )",
    "Two Years (2004 2007)",
    "Before Zero (-199)",
    "Too Long (99999999999)",
    "Double Space  (2009)",
    "\N{IDEOGRAPHIC SPACE}\tPadded (1985)\N{NO-BREAK SPACE} ",
    '"Big" Day, The \\ (1995)',
    "Wide Digits (\N{FULLWIDTH DIGIT TWO}001)",
    "Long " * 2_000 + "(1999)",
    "Blank ()",
    "Tight(1999)",
    " (1984)",
    "",
    None,
]
GENRES = [
    "Farce",
    "Farce|Heist",
    "Heist|Farce",
    "farce| Farce",
    "Ghost|Ghost",
    "Quest|",
    "Song & Dance|Épopée",
    "It's `odd`.|\N{FILM FRAMES}|\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "(no genres listed)|Quest",
    "(no genres listed)",
    "rating",
    "",
    None,
]
RATING_LINES = [
    "1::2::3::4",
    "1::2::3::4",
    " -1 :: 002 :: 03.50 :: -0 ",
    "9223372036854775807::-9223372036854775808::0.5::0",
    "9223372036854775808::1::3::4",
    "+1::2::3::4",
    "1:::2::3::4",
    '"1"::2::3::4',
    "1::2::3.::4",
    "1::2::-3::4",
    "1::2::3,5::4",
    "1::2::NaN::4",
    "1::2::1e0::4",
    "1::2::3::\t4",
    "1::2::3::",
    "1::2::0::4",
    "1::2::3.25::4",
    "1::2::5.5::4",
    "1::2::3",
    "1::2::3::4::",
    "::".join("1" * 5_000),
    "user::item::rating::ts",
    "",
    None,
]
FILE_NAMES = ["a.dat", "00001", "in box/ü=1%.dat", "_hidden", ""]
MOVIE_LINES = [
    '1::"Big" Day, The (1995)::A|B',
    ' 01 ::"Big" Day, The (1995)::A|B',
    "2::a::b (1990)::C",
    "3::short",
    "4",
    "5::One (1990)::A",
    "5::Other (1990)::A",
    "-6:: padded ::: A ",
    "m7::Bad Id::A",
    "99999999999999999999::Huge Id::A",
    "::No Id::A",
    "",
    None,
]
VALIDATION_LINES = [
    "user_id,item_id,rating,ts,title,genres",
    "77,1,4,946684800,Red Ring (1995),Farce",
    "77,1,4,946684800,Red Ring (1995),Farce",
    '"77","2","3.5","-1","A ""B"", C\\ (1962)","Farce|Unknown"',
    '0,0,1,0,"",""',
    ",,,,,",
    '5,5,NA,soon, padded ,""""',
    "#5, 5,-3,1.5,NA,\\",
    f'99999999999999999999,3,2.25,7,"{"long, " * 5_000}(2001)",Heist',
    '1,2,3,4,stray " quote,A',
    '1,2,3,4,"unclosed,A',
    '1,2,3,4,"closed" early,A',
    "1,2,3,4,A",
    "1,2,3,4,A,B,C",
    " ",
    "",
    None,
]


def make_edge_case_ratings(n_rows: int, seed: int, keys: int = 30) -> list[tuple]:
    """Generate skewed ratings: about a third belong to one user and a tenth are duplicates."""
    rng = random.Random(seed)

    def maybe_inject_edge_case(value, edge_cases: list):
        return rng.choice(edge_cases) if rng.random() < 0.15 else value

    def make_row() -> tuple:
        if rng.random() < 0.1:
            return HOT_USER, 1, 4.0, 1_000_000_000
        return (
            maybe_inject_edge_case(
                HOT_USER if rng.random() < 0.3 else rng.randrange(keys), EDGE_CASE_IDS
            ),
            maybe_inject_edge_case(rng.randrange(keys), EDGE_CASE_IDS),
            maybe_inject_edge_case(rng.choice(HALF_STEPS), [None]),
            maybe_inject_edge_case(
                rng.randrange(1_100_000_000, 1_250_000_000), EDGE_CASE_TIMESTAMPS
            ),
        )

    rows = [make_row() for _ in range(n_rows)]
    rows += [
        (900, 901, None, None),
        (None, None, None, None),
        (seed + 902, seed + 903, 0.5, 5),
    ]
    row_ids = rng.sample(range(-5, 3 * len(rows)), len(rows))
    return [(row_id, *row) for row_id, row in zip(row_ids, rows)]


def write_edge_case_tables(data_dir: Path) -> None:
    item_ids = [*range(27), 33, 901, 5 + 2**32, 2**63 - 1]
    movies = [
        (item_id, TITLES[i % len(TITLES)], GENRES[i % len(GENRES)])
        for i, item_id in enumerate(item_ids)
    ]
    movies += [
        (34, "Newly Listed (2010)", "Interactive"),
        (999, "Never Rated (1900)", "Silent"),
    ]
    arrivals = [-1, 0, 1_254_355_199, 1_254_355_200, 1_254_441_600]
    feed = [
        (*row, arrivals[row[0] % len(arrivals)])
        for row in make_edge_case_ratings(120, seed=3, keys=36)
    ]
    rating_lines = [(name, line) for name in FILE_NAMES for line in RATING_LINES]
    validation_lines = [(i, "v.csv", line) for i, line in enumerate(VALIDATION_LINES)]

    write_table(data_dir, "ratings", make_edge_case_ratings(700, seed=1))
    write_table(data_dir, "holdout", make_edge_case_ratings(200, seed=2, keys=36))
    write_table(data_dir, "movies", movies)
    write_table(data_dir, "rating_feed", feed + feed[::3])
    write_table(
        data_dir, "rating_lines", [(i, *row) for i, row in enumerate(rating_lines)]
    )
    write_table(data_dir, "movie_lines", enumerate(MOVIE_LINES))
    write_table(data_dir, "validation_lines", validation_lines)
