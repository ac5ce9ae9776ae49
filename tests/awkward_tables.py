"""Small source tables covering edge cases: ties, nulls, boundary values, duplicates and hot keys.

All names and addresses are synthetic, and the malformed dump lines are intentionally corrupted.
"""

from __future__ import annotations

import random
from datetime import date, timedelta

from tests.support import LINK_LOSS, LOOKUPS, at, card, make_dump_line

HOT_KEY = (7, 13)
COLLIDING_KEYS = [(244, 80), (982, 83)]
SENTINEL_KEYS = [(0, 0), (0, 1), (0, None), (None, 5), (3, None)]
REGULAR_KEYS = [(group, cell) for group in (-1, 1, 2) for cell in range(1, 17)]

# Timestamps cluster on both sides of these boundaries: the start of the load window, month and year ends, a DST gap.
BASE_TIMESTAMPS = [
    "2017-01-01",
    "2017-02-01",
    "2018-01-01",
    "2018-11-15 12:00",
    "2019-03-31 02:30",
    "2019-07-01",
    "2019-12-02",
]
OFFSET_SECONDS = [
    -601,
    -600,
    -300.5,
    -300,
    -61,
    -1,
    -0.001,
    0,
    0,
    0.999,
    1,
    60,
    299,
    300,
    301,
    600,
    86400,
    86401,
]

EDGE_CASE_EVENT_TYPES = [
    (11, "Канал потерян", 400, "*"),
    (12, "Объект взят", None, " *"),
    (13, None, 9, "*"),
    (999, "?", 1, "*"),
]

NAMES = [
    *(
        None,
        "",
        " \t",
        "Петров А.Б.",
        "Петров\xa0А. Б.",
        "петров а.б.",
        "Петрова А.В.",
        "А.Б. Петров",
    ),
    *(
        "ИП Юдин",
        "Магазин Юдин В.Г.",
        " ООО Зюйд\r\n",
        "ООО Зюд",
        "ООО Норд",
        "Типография",
        "Я",
    ),
]
ADDRESSES = [
    *(
        None,
        "\xa0",
        "c.Энск,ул.Мира,5",
        "с. Энск , ул.Мира, 5",
        "С.ЭНСК,УЛ.МИРА,5",
        "г.Энск ул.Южная д.5",
    ),
    *(
        ",пер.Тихий 1",
        "станица Энская",
        "г.Энск, ТЦ «Юг»",
        "Мира 5 кв.3",
        "пос Энский.,ш. Восточное (двор)",
    ),
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_outlier(value, *outliers):
        return choice(outliers) if rng.random() < 0.06 else value

    def random_timestamp():
        return at(choice(BASE_TIMESTAMPS)) + timedelta(seconds=choice(OFFSET_SECONDS))

    def random_key():
        return choice(
            [
                HOT_KEY,
                HOT_KEY,
                choice(REGULAR_KEYS),
                choice(REGULAR_KEYS),
                choice(COLLIDING_KEYS),
                choice(SENTINEL_KEYS),
            ]
        )

    def random_event():
        code = maybe_outlier(
            choice([0, 1, 2, 3, 3, 4, 5, 6, 10, 11, 12, 13, 255]), None, -1, 256, 2**40
        )
        return (
            maybe_outlier(random_timestamp(), None, at("2000-01-01"), at("2031-01-01")),
            *random_key(),
            code,
        )

    def random_card(key):
        return card(
            *key,
            naimobj=choice(NAMES),
            adrobj=choice(ADDRESSES),
            kodorg=maybe_outlier(rng.randrange(25), None, -1, 2**40),
            kateg=maybe_outlier(choice([0, 0, 0, 1, 2, 4, 9]), None, 256),
            guard=maybe_outlier(choice([0, 1, 1, 7]), None, -1),
            blkhardware=maybe_outlier(
                choice(["7", "8", "9", "07", "7.0", " 8", "1F", "нет", "", None]),
                "1.5",
                "300",
                "-1",
            ),
            created=maybe_outlier(
                choice(
                    [
                        date(2015, 1, 1),
                        date(2015, 1, 2),
                        date(2016, 2, 29),
                        date(2020, 1, 2),
                    ]
                ),
                None,
            ),
            datazakl=choice([None, date(2014, 5, 6), date(2018, 7, 8)]),
            ndog=choice(
                [None, "", " б/н", f"Д-{rng.randrange(12)}", f" Д-{rng.randrange(12)} "]
            ),
        )

    cards = [random_card(key) for key in [*REGULAR_KEYS[4:], (0, 0), (0, 9)]]
    cards += [
        card(*key, kodorg=key[0]) for key in [HOT_KEY, *COLLIDING_KEYS, (5, 1), (5, 2)]
    ]

    event_ids = rng.sample(range(-20, 1500), 1200)
    events = [(event_id, *random_event()) for event_id in event_ids]
    jamming_start = at("2017-12-31 23:58:30")
    events += [
        (2000 + cell, jamming_start + timedelta(seconds=40 * cell), 1, cell, LINK_LOSS)
        for cell in range(9)
    ]

    def random_alarm(alarm_id):
        created = random_timestamp()
        closed, sent, arrived = (
            created + timedelta(seconds=choice(OFFSET_SECONDS[4:])) for _ in range(3)
        )
        timestamps = (
            maybe_outlier(created, None),
            maybe_outlier(closed, None, at("2031-01-01")),
            choice([None, sent]),
            choice([None, arrived]),
        )
        return alarm_id, *random_key(), *timestamps, choice([None, -3, 1, 1, 2, 3, 27])

    alarms = [random_alarm(alarm_id) for alarm_id in range(5, 200)]
    alarms.sort(key=lambda row: row[3] or at("2018-01-01"))
    alarms = [(alarm_id, *row[1:]) for alarm_id, row in enumerate(alarms, 5)]
    alarm_events = [
        (
            maybe_outlier(rng.randrange(500), None),
            maybe_outlier(rng.randrange(205), None, 100),
        )
        for _ in range(420)
    ]

    events_by_id = {row[0]: row[1:] for row in events}
    feed = [
        (
            event_id,
            *choice([events_by_id.get(event_id) or random_event(), random_event()]),
            at(extracted_at),
        )
        for extracted_at in ("2020-01-01", "2020-01-02 03:00", "2020-01-03 03:00")
        for event_id in rng.sample([*range(1350, 1500), *range(2000, 2100)], 120)
    ]

    dump_keys = [
        *REGULAR_KEYS[:8],
        ("05", "1"),
        ("5", "01"),
        ("12x", 1),
        (" -0 ", 1),
        (None, 1),
        ("+" + "9" * 30, 2),
    ]
    dump_lines = []
    for line_id in range(120):
        fields = list(random_card(choice(dump_keys)))
        fields[4] = maybe_outlier(
            choice([1, "+1", " 2.0 "]), "7,0", "7d", "9" * 45, "0.5"
        )
        fields[9] = maybe_outlier(
            choice(["2015-01-01", "2019-03-31 02:30:00", " 29.02.2016"]),
            "29.02.2015",
            "0000-00-00",
            "?",
        )
        dumped_at = choice(["2020-02-01", "2020-03-01", "2020-04-01"])
        dump_lines.append(
            make_dump_line(
                line_id, dumped_at, fields, choice(["WIN1251", "UTF8", None])
            )
        )
    delimiters = b"|" * 11
    malformed_lines = [
        (None, None),
        ("UTF8", b""),
        ("WIN1251", b"\x98" + delimiters),
        (None, b"\xff" + delimiters),
        (None, b"1|2"),
    ]
    dump_lines += [
        (line_id, at("2020-02-01"), *line)
        for line_id, line in enumerate(malformed_lines, 500)
    ]

    return {
        "defobj": cards,
        "event_data": events,
        "alarm": alarms,
        "alarm_event": alarm_events + alarm_events[:30],
        "event_feed": feed + feed[:30],
        "defobj_dump": dump_lines,
        "mess": LOOKUPS["mess"] + EDGE_CASE_EVENT_TYPES,
    }
