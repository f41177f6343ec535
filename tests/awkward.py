"""Small tables that cover many edge cases. All data here, including the malformed text, is synthetic."""

from datetime import timedelta
from itertools import product
from math import inf, nan
from random import Random

from roadpace.sources.snapshot_lines import HEADER
from tests.city import at, make_distance_rows, get_site_coordinates, make_speed_row

# The two non-ASCII letters sort in opposite orders by code point and by UTF-16 code unit.
MALFORMED_PLATES = [
    "aaa-1111",
    " AAA1111",
    "ＡAA1111",
    "𝐀AA1111",
    'A;"B\\',
    "A\r\nB",
    "\t",
    "AAA1111\n",
]
PLATES = ["AAA1111", "AAA1112", "BBB2C22", *MALFORMED_PLATES]
BLANK_PLATES = [None, "", "  "]
# Around noon, midnight, month end, the last second of a day and the start of daylight saving time.
START_TIMES = [
    "2023-02-01 11:59:00",
    "2023-02-02 23:29:59",
    "2023-02-10 07:00:00",
    "2023-02-28 23:59:56.5",
    "2023-03-03 11:59:00",
    "2023-03-12 01:58:00",
    "2023-04-30 23:30:00",
    "2023-05-25 17:14:00",
    "2023-06-01 23:59:58",
    "2000-01-01 00:00:00",
]
# Boundary values for every threshold, in seconds. 1000 m takes 60 s at the speed limit and 18 s at 200 km/h.
GAPS = [
    0,
    0,
    0.5,
    0.999999,
    1,
    2,
    2.000001,
    3,
    17.999999,
    18,
    30,
    59.999999,
    60,
    120,
    600,
    1800,
    1800.000001,
]
DELAYS = [
    None,
    -60,
    60,
    60,
    60,
    3600,
    86400,
    86400.000001,
    30 * 3600,
    72 * 3600,
    72 * 3600 + 0.000001,
]
SPEEDS = [10.0, 12.5, 20.0, 24.9, 24.9, 25.0, 50.0, 60.0, 60.1, 95.5, 400.0]
INVALID_SPEEDS = [None, nan, inf, 0.0, -1.0, 400.1]

VALID_LINE = "7;2023-02-10 08:00:00;OLD0001;50.0;-17.91;-31.91;S1;Centro;Sul;1;Automóvel;2;1.000;100;36.0;08:00"


def make_line_with_field(position: int, text: str) -> str:
    fields = VALID_LINE.split(";")
    fields[position] = text
    return ";".join(fields)


VALID_LINES = [
    VALID_LINE,
    VALID_LINE,
    make_line_with_field(0, '"-007"'),
    make_line_with_field(0, "9223372036854775807"),
    make_line_with_field(1, "2024-02-29 23:59:59.999999"),
    make_line_with_field(1, "2023-03-12 02:30:00.5"),
    make_line_with_field(2, ""),
    make_line_with_field(2, '""'),
    make_line_with_field(2, '"a;""b"""'),
    make_line_with_field(2, " padded\\ "),
    make_line_with_field(7, '"' + 'x"";' * 20_000 + '"'),
    make_line_with_field(12, "-999999999.999"),
    make_line_with_field(15, ""),
]
MALFORMED_LINES = [
    " ",
    HEADER + " ",
    VALID_LINE[:40],
    VALID_LINE + ";",
    VALID_LINE + VALID_LINE,
    *(
        make_line_with_field(0, text)
        for text in ("", "+7", " 7", "7.0", "٧", "7\n", "9223372036854775808")
    ),
    *(
        make_line_with_field(1, f"2023-02-10{text}")
        for text in ("T08:00:00", " 24:00:00", " 08:00:60", " 08:00:00.1234567")
    ),
    *(
        make_line_with_field(1, f"{text} 08:00:00")
        for text in ("2023-02-29", "10/02/2023", "0000-01-01")
    ),
    *(
        make_line_with_field(2, text)
        for text in ('"open', 'in"side', '"a"b', '"a"b"', '"')
    ),
    *(
        make_line_with_field(3, text)
        for text in ("50,0", "5e1", "NaN", ".5", "5.", "9" * 400)
    ),
    make_line_with_field(9, "2147483648"),
    *(make_line_with_field(12, text) for text in ("1.0001", "1000000000")),
]


def make_edge_case_passages(seed: int = 1) -> list[tuple]:
    rng = Random(seed)

    def sample_value(common: list, rare: list):
        return rng.choice(rare if rng.random() < 0.06 else common)

    rows = []
    for start, _ in product(START_TIMES, range(5)):
        convoy_plates = rng.sample([*PLATES, *["0000000"] * 6], rng.randint(1, 3))
        time = at(start)
        for _ in range(rng.randint(1, 16)):
            time += timedelta(seconds=rng.choice(GAPS))
            lane = sample_value(
                [1, 2, 3, 4, 5, 11, 12], [6, 7, 8, 9, 10, 13, 14, 99, None]
            )
            for plate in convoy_plates:
                seen_at = time + timedelta(seconds=sample_value([0], [3, 3.000001]))
                delay = rng.choice(DELAYS)
                row = (
                    sample_value([seen_at], [seen_at, None]),
                    sample_value(
                        [plate],
                        [
                            *BLANK_PLATES,
                            *(plate[:-1] + last_digit for last_digit in "389"),
                        ],
                    ),
                    sample_value(SPEEDS, INVALID_SPEEDS),
                    sample_value(SPEEDS, INVALID_SPEEDS),
                    sample_value([1, 2, 3], [4, 5, 99, None]),
                    lane,
                    sample_value([1, 2, 3], [4, 5, 99, None]),
                    None if delay is None else seen_at + timedelta(seconds=delay),
                )
                rows += [row] * sample_value([1], [2, 9])
    rng.shuffle(rows)
    return rows


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = Random(seed)
    distances = [1000, 1000, 1000, 1431, 2500, 0, None, 300_000]
    roads = [
        (a, b, 0 if a == b else rng.choice(distances))
        for a, b in product(range(1, 6), repeat=2)
        if a + b != 7
    ]
    unmatched_distance_row = (
        900,
        None,
        None,
        *get_site_coordinates(1)[1:],
        None,
        *get_site_coordinates(2),
        None,
        None,
        None,
        5,
        None,
        5,
    )
    ids = [
        1,
        2,
        2,
        3,
        3,
        3,
        4,
        7,
        7,
        9,
        9,
        *range(10, 60),
        5_000_000_000,
        5_000_000_000,
    ]
    times = [
        "2023-02-10 08:00:00",
        "2023-02-11 23:58:00",
        "2023-02-12 00:03:00",
        "2023-03-12 02:30:00",
    ]
    speeds = [36.0] * 6 + [35.999, 36.001, 37.0, 900.0]
    plates = ["OLD0001", *PLATES]
    loaded_speeds = [
        make_speed_row(
            row_id, rng.choice(times), rng.choice(plates), rng.choice(speeds)
        )
        for row_id in ids
    ]
    lines = [None, "", HEADER, *VALID_LINES, *MALFORMED_LINES]
    intervals = [(0, 60), (0, 1800), (30, 4000), (60, 0)]
    reports = [
        (
            rng.randrange(12),
            rng.choice([1, 2, 3, 4, 99, None]),
            *(at(start, seconds) for seconds in interval),
        )
        for start, interval in product(START_TIMES, intervals)
    ]
    return {
        "passages": make_edge_case_passages(seed),
        "devices": [
            (1, "007"),
            (2, "007"),
            (3, " S3 "),
            (4, None),
            (5, ""),
            (6, "unused"),
        ],
        "lanes": [
            *((site, site, "Centro") for site in range(1, 11)),
            (11, 1, 'Vila; "Nova"'),
            (12, 2, ""),
            (13, None, "Centro"),
            (14, 3, None),
        ],
        "sites": [
            *(
                (
                    site,
                    site % 2 + 1,
                    *(text.replace(".", ",") for text in get_site_coordinates(site)),
                )
                for site in range(1, 6)
            ),
            (6, 1, *get_site_coordinates(1)),
            (7, 1, "n/d", ""),
            (8, None, " -17,910", "-181"),
            (9, 3, None, None),
            (20, 99, "-17,910", "+31"),
        ],
        "city_regions": [(1, "Sul"), (2, "sul "), (3, None)],
        "vehicle_classes": [
            (1, 5, "Ônibus"),
            (2, 5, "ÔNIBUS"),
            (3, 9, "Caminhão; 3"),
            (4, None, "?"),
            (5, 1, None),
        ],
        "site_distances": [
            *make_distance_rows(
                [*roads, (1, 2, 1000), (1, 2, 1100), (5, 5, 40), (2, 5, -10)]
            ),
            unmatched_distance_row,
        ],
        "loaded_speeds": [
            *loaded_speeds,
            *loaded_speeds[:3],
            make_speed_row(70, times[0]),
        ],
        "load_history": [
            (None,),
            (at(times[0]),),
            (at("2023-03-03 23:59:59.9"),),
            (at("2022-12-31 00:00:00"),),
        ],
        "snapshot_lines": [
            (3 * n, rng.choice(["a.csv", "b.csv", None]), text)
            for n, text in enumerate(lines)
        ],
        "incident_reports": [
            *reports,
            *reports[:5],
            (5_000_000_000, 1, None, at(START_TIMES[-1])),
        ],
    }
