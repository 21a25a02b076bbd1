"""Small synthetic tables covering edge cases. Many rows are deliberately malformed."""

import random

from tests.support import to_webkit_timestamp, number_lines

LONG_MAX, LONG_MIN = 2**63 - 1, -(2**63)


def edge_case_tables() -> dict[str, list[tuple]]:
    """Return deterministic edge-case rows for every input table."""
    rng = random.Random(7)
    relationship_types = ["follow", "follow", "friend", "Follow", " follow", None]
    airport_codes = [None, "ÄAAA", "QAAA", "qbbb"]
    return {
        "book_lines": _book_lines(),
        "student_lines": _student_lines(),
        "rating_lines": _rating_lines(rng),
        "movie_lines": _movie_lines(),
        "urls": _urls(),
        "visits": _visits(rng),
        "state_values": _state_values(),
        "people": [
            (f"p{i}", rng.choice([None, "", " Ana ", "Bo"]), i or None)
            for i in range(30)
        ],
        "relationships": _edges(rng, "p", relationship_types),
        "airports": [(f"a{i % 30}", rng.choice(airport_codes)) for i in range(45)],
        "routes": _edges(rng, "a", [1111, 2222, 9999, None]),
        "flights": _flights(rng),
    }


def _book_lines() -> list[tuple]:
    lines = [
        (1, "Banana banana  cherry apple"),
        (1, "orange apple, CHERRY"),
        (1, ""),
        (2, "tab\tbed no\u00a0break first\r\nsecond\nthird!\rfourth "),
        (
            2,
            "ПРИВЕТ привет 📘📘📘📘📘 📘📘📘📘📘📘 \uff5e\uff5e\uff5e\uff5e\uff5e\uff5e",
        ),
        (2, "cafe\u0301s cafés CAFÉS! " + "endless " * 3_000),
        (3, "no long word"),
        (-4, " "),
    ]
    return [
        (line_id, book_id, line) for line_id, (book_id, line) in enumerate(lines * 2)
    ]


def _student_lines() -> list[tuple]:
    gpas = ["4.5", "3.6", "3.59", "3.2", "3.19", "2.8", "2.79"]
    gpas += ["NaN", " nAn ", "-1", ".5", "3.", "3e0"]
    invalid_gpas = [
        "",
        "n/a",
        "1e999",
        "inf",
        "-nan",
        "3.5f",
        "0x1p1",
        "\t3.0",
        "3.0\n",
        "٣",
    ]
    return number_lines(
        *(
            f"{20 - i},Name {i},00{i},{gpa}"
            for i, gpa in enumerate(gpas + invalid_gpas)
        ),
        *["7,Kim,0015550100,3.6"] * 12,
        " 007 , Kim ,,3.0,extra,fields",
        "-3,,,2",
        f"{LONG_MAX},Edge,1,3",
        f"{LONG_MAX + 1},Over,1,3",
        '8,"Lee, Jr",555,3.0',
        "7.0,Kim,1,3",
        "9,Short,1",
        "   ",
        "",
        first=-5,
    )


def _rating_lines(rng: random.Random) -> list[tuple]:
    user_ids = [*range(1, 27), -5, LONG_MAX, LONG_MIN]
    movie_ids = [*range(1, 40), -1, LONG_MAX]
    lines = ["user,movie,rating,at"]
    for user_id in user_ids:
        rated_movie_ids = {
            1,
            2,
            3,
            *rng.sample(movie_ids[:16], 10),
            *rng.sample(movie_ids, rng.randrange(20)),
        }
        fixed_rating = {4: "0", 5: "4", 6: "4.0", 7: "-2.5"}.get(user_id)
        lines += (
            f"{user_id},{movie_id},{fixed_rating or rng.randrange(1, 11) / 2},0"
            for movie_id in rated_movie_ids
        )
    lines += ["2,1,0.5"] * 200
    lines += [
        " +002 , 03 , 5e-1 ",
        "90,1,3",
        "91,999,3",
        "user,movie,rating,at",
        "",
        " ",
        "2,2",
    ]
    lines += ["2,2,NaN", "2,2,1e999", "2,2,", "2,x,3", '"2",2,3', f"{LONG_MAX + 1},2,3"]
    return number_lines(*lines)


def _movie_lines() -> list[tuple]:
    return number_lines(
        "30,A header that looks like a movie",
        "1,First title",
        '2,"Harbor, The (1999)",Drama',
        '3,"Say ""when"", please"',
        '4,"Never closed, at all',
        '5,"Closed"early,Drama',
        '6,"",Drama',
        "7,",
        " 8 , padded ",
        '9,"' + 'long ""and"", ' * 2_000 + '"',
        "1,Zweiter Titel é",
        "30,A header that looks like a movie",
        "10",
        "x,Bad id",
        "",
        first=10,
    )


def _urls() -> list[tuple]:
    urls = [
        "https://www.example.com/a",
        "https://www.example.com/a",
        "http://example.com",
        "https://awww.example.com/x",
        "https://WWW.Example.com:8080/x",
        "https://example.com?q=1",
        "https://u@example.com/a//b",
        "https://wwwww.w.example/",
        "https://bücher.example/ x",
        "file:///C:/a.txt",
        "//",
        "about:blank",
        "",
        None,
    ]
    return [(url_id, url, url_id % 3) for url_id, url in enumerate(urls, 1)]


def _visits(rng: random.Random) -> list[tuple]:
    days = ["1970-01-01", "2020-03-07", "2020-03-14", "2020-03-21", "2020-03-28"]
    timestamps = [
        to_webkit_timestamp(day) + offset for day in days for offset in (-1, 0)
    ]
    max_timestamp = to_webkit_timestamp("9999-12-31 23:59:59.999999")
    timestamps += [
        0,
        -1,
        max_timestamp,
        max_timestamp + 1,
        LONG_MAX,
        LONG_MIN,
        to_webkit_timestamp("2020-03-08 02:30"),
    ]
    url_ids = [1] * 8 + list(range(2, 17))
    return [
        (visit_id, rng.choice(url_ids), rng.choice(timestamps))
        for visit_id in range(600)
    ]


def _state_values() -> list[tuple]:
    overflow_rows = [("Big", LONG_MAX)] * 3 + [("Low", LONG_MIN)] * 2
    return overflow_rows + [
        (None, 1),
        (None, 2),
        ("", 5),
        ("big", 1),
        (" Big", None),
        ("big", None),
    ]


def _edges(rng: random.Random, prefix: str, attributes: list) -> list[tuple]:
    """Generate a graph with a dense core and hub, a long path, a 2-cycle and isolated vertices."""
    endpoints = (
        [f"{prefix}{i}" for i in range(12)] + [f"{prefix}1"] * 6 + [None, "stranger"]
    )
    pairs = [(rng.choice(endpoints), rng.choice(endpoints)) for _ in range(150)]
    pairs += [(f"{prefix}{i}", f"{prefix}{i + 1}") for i in [*range(11, 23), 25]]
    pairs += [
        (f"{prefix}26", f"{prefix}25"),
        (f"{prefix}27", None),
        (f"{prefix}28", f"{prefix}28"),
    ]
    return [(src, dst, rng.choice(attributes)) for src, dst in pairs]


def _flights(rng: random.Random) -> list[tuple]:
    valid_dates = [
        "31/01/20",
        "29/02/20",
        "08/03/20",
        "31/12/20",
        "01/01/00",
        "31/12/99",
    ]
    dates = valid_dates * 6 + [
        "30/02/20",
        "29/02/21",
        "1/1/20",
        " 01/01/20",
        "2020-01-01",
        None,
    ]
    valid_times = ["00:00", "00:13", "02:30", "12:00", "23:29", "23:59"]
    times = valid_times * 6 + ["24:00", "12:60", "9:30", "12:00\n", "", None, None]
    airport_codes = ["QAAA"] * 3 + ["QBBB", "qaaa", "", None]
    column_choices = [
        ["X-1", "X-2", "X-3", None],
        dates,
        times,
        dates,
        airport_codes,
        airport_codes,
        times,
    ]
    return [
        (flight_id, *map(rng.choice, column_choices)) for flight_id in range(-50, 250)
    ]
