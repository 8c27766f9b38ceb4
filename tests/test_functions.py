import json
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from pacehouse.functions import calendar, geo, units
from pacehouse.functions.json_values import JsonField, with_json_fields
from tests.support import parse_utc


def evaluate(spark, expression, schema: str, rows: list) -> list:
    df = spark.createDataFrame(
        [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )
    return df.select(expression).toArrow().column(0).to_pylist()


def round_half_up(number: Decimal) -> int:
    return int(number.quantize(Decimal(1), ROUND_HALF_UP))


def test_lengths_use_decimal_half_up_rounding(spark):
    rng = Random(0)
    metres = [7005.0, 2675.0, -2675.0, 1.15, 0.05, 4.999999999, 1e12 + 5]
    metres += [
        rng.randrange(-(10**6), 10**6) * 5 / 10 ** rng.randrange(4) for _ in range(5000)
    ]
    decimals = [Decimal(repr(value)) for value in metres]
    assert evaluate(spark, units.to_decametres("m"), "m double", metres) == [
        round_half_up(value / 10) for value in decimals
    ]
    assert evaluate(spark, units.to_decimetres("m"), "m double", metres) == [
        round_half_up(value * 10) for value in decimals
    ]


def test_minutes_are_rounded_to_hundredths(spark):
    seconds = [*range(-200, 200), 2**31 - 1]
    expected = [round_half_up(Decimal(value) * 100 / 60) for value in seconds]
    assert evaluate(spark, units.to_centiminutes("s"), "s bigint", seconds) == expected


def test_pace_is_zero_without_distance_and_null_without_minutes(spark):
    totals = [
        (201.0, 200.0),
        (-201.0, 200.0),
        (None, 200.0),
        (5.0, 0.0),
        (5.0, -1.0),
        (5.0, None),
        (None, None),
    ]
    paces = evaluate(
        spark, units.pace(F.col("t"), F.col("d")), "t double, d double", totals
    )
    assert paces == [1.01, -1.01, None, 0, 0, 0, 0]


def test_weeks_start_on_sunday_in_utc(spark):
    timestamps = [
        parse_utc("2024-01-06 23:59:59.999999"),
        parse_utc("2024-01-07 00:00"),
        parse_utc("1969-12-27 23:59:59.5"),
        None,
    ]
    weeks = evaluate(
        spark, calendar.week_start(calendar.utc_date("t")), "t timestamp", timestamps
    )
    assert weeks == [date(2023, 12, 31), date(2024, 1, 7), date(1969, 12, 21), None]


def test_parses_only_valid_timestamps_with_utc_offset(spark):
    cases = {
        "2024-01-01T11:00:00Z": parse_utc("2024-01-01 11:00"),
        "2024-01-01T11:00:00.25+05:30": parse_utc("2024-01-01 05:30:00.25"),
        "2024-01-01T11:00-0800": parse_utc("2024-01-01 19:00"),
        "2024-01-01T11:00:00": None,
        "2024-01-01": None,
        "2023-02-29T11:00:00Z": None,
        "2024-01-01T11:00:00Z\n": None,
        "now": None,
    }
    assert evaluate(
        spark, calendar.parse_iso_timestamp(F.col("s")), "s string", list(cases)
    ) == list(cases.values())


def test_timestamps_are_formatted_in_utc(spark):
    # This wall-clock time falls in a daylight saving gap in the session time zone.
    formatted = F.array(
        calendar.format_iso_timestamp("t"), calendar.format_file_timestamp("t")
    )
    assert evaluate(
        spark, formatted, "t timestamp", [parse_utc("2024-03-10 02:30:00.5")]
    ) == [["2024-03-10T02:30:00.5+00:00", "2024-03-10_02-30-00"]]


def test_haversine_uses_shortest_path_across_antimeridian(spark):
    schema = "start_latitude double, start_longitude double, end_latitude double, end_longitude double"
    routes = [(0.0, 179.5, 0.0, -179.5), (10.0, 20.0, -10.0, -160.0)]
    metres = evaluate(spark, geo.haversine_metres("start", "end"), schema, routes)
    assert metres == pytest.approx([111_195.08, 20_015_114.4])


def test_json_fields_require_well_formed_object_and_matching_type(spark):
    # The malformed documents are synthetic.
    malformed = [
        None,
        "",
        "null",
        "7",
        '[{"n":1}]',
        '{"n":1',
        '{"n":1}}',
        '{"n":1} x',
        '{"n":1},{"n":2}',
        "{'n':1}",
    ]
    malformed += [
        '{"n":1,}',
        '{"n":NaN}',
        '{"o":{"s":"a\n,"x":1},"n":1}',
        '{"n":1,"o":{"s":"a"}',
    ]
    malformed += [
        '{"n":1}],"x":[1',
        '{"n":1}],"end":true} junk',
        '],"docs":[{"n":1}',
        '{"n":1},"x":2',
    ]
    malformed += ["""{"o":{"s":'a'}}"""]
    cases = dict.fromkeys(malformed, (False, False, None, None)) | {
        ' {"n": 1, "o": {"s": "\\u00e9"}, "x": []}\n': (True, True, 1, "é"),
        '{"N": 1, "o": null}': (True, True, None, None),
        '{"o": {"s": "7"}}': (True, True, None, "7"),
        '{"o": {"s": "{}"}}': (True, True, None, "{}"),
        '{"n": "1", "o": {"s": "false"}}': (True, False, None, "false"),
        '{"n": 1.0, "o": {"s": ""}}': (True, False, None, ""),
        '{"n": 1, "o": {"s": false}}': (True, False, 1, None),
        '{"n": 1, "o": {"s": -7e3}}': (True, False, 1, None),
        '{"o": [{"s": "a"}], "n": 1}': (True, False, 1, None),
        '{"x": [[{"y": "}]"}]], "n": 1}': (True, True, 1, None),
        '{"k": 1, "k": 2, "o": {"s": true}}': (True, False, None, None),
        '{"k": 1, "k": 2, "o": {"s": "true"}}': (True, True, None, "true"),
        '{"o": {"s": {"k": 1, "k": 2}}}': (True, False, None, None),
    }
    fields = {"n": JsonField("n", "bigint"), "s": JsonField("o.s", "string")}
    parsed_df = with_json_fields(
        spark.createDataFrame([(text,) for text in cases], "text string"),
        "text",
        fields,
    )
    assert {
        row.text: (row.well_formed, row.well_typed, row.n, row.s)
        for row in parsed_df.collect()
    } == cases


def test_json_parsing_matches_stdlib_on_fuzzed_input(spark):
    rng = Random(7)

    def generate_fuzzed_json() -> str:
        # Start from a valid synthetic document, sometimes with duplicate keys or a type mismatch. Then either wrap
        # it in random JSON tokens, or insert, replace or delete up to three characters.
        text = '{"x": [1.5, {"n": "a"}], "n": -120, "o": {"y": true, "s": "10"}, "z": null}'
        text = text.replace('"z"', rng.choice(['"z"', '"x"'])).replace(
            '"10"', rng.choice(['"10"', '"10"', "10"])
        )
        if rng.random() < 1 / 3:
            tokens = [
                *"{}[],1",
                '"x":',
                '],"x":[',
                '],"docs":[',
                '],"end":true}',
                ',"end":true}',
            ]
            prefix, suffix = (
                "".join(rng.choices(tokens, k=rng.randrange(limit))) for limit in (2, 4)
            )
            return prefix + text + suffix
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", *'{}[]",:\\ \n-.01en'])
                + text[index + rng.randrange(2) :]
            )
        return text

    def parse_with_stdlib(text: str, key_order: int) -> tuple:
        try:
            document = json.loads(
                text, object_pairs_hook=lambda pairs: dict(pairs[::key_order])
            )
            number = document.get("n")
            nested = document.get("o")
        except (ValueError, AttributeError):
            return False, None, None
        string = nested.get("s") if isinstance(nested, dict) else None
        return (
            True,
            number if type(number) is int else None,
            string if isinstance(string, str) else None,
        )

    # JSON does not define precedence for duplicate keys, so accept either the first or the last value.
    expected = {
        text: (parse_with_stdlib(text, 1), parse_with_stdlib(text, -1))
        for text in (generate_fuzzed_json() for _ in range(30_000))
    }
    fields = {"n": JsonField("n", "bigint"), "s": JsonField("o.s", "string")}
    parsed_df = with_json_fields(
        spark.createDataFrame([(text,) for text in expected], "text string"),
        "text",
        fields,
    )
    assert [
        row
        for row in parsed_df.collect()
        if (row.well_formed, row.n, row.s) not in expected[row.text]
    ] == []
