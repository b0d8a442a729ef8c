"""Edge-case tests for the column functions. All malformed inputs are synthetic."""

import hashlib
import json
import random
import uuid
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.functions import col, expr

from docketlake.functions.dates import parse_date, seconds_between, timestamp_literal
from docketlake.functions.hashing import derived_uuid, fingerprint, sample_bucket
from docketlake.functions.numbers import parse_integer, percentage
from docketlake.functions.sql_functions import register_functions
from docketlake.functions.text import parse_zip5, null_if_missing, normalize_text
from docketlake.operators.frames import constant_table
from docketlake.operators.json_columns import with_json_objects
from tests.support import pairs

THIRD_OF_FEBRUARY = date(2021, 2, 3)
YEAR_FIRST_CASES = {
    **dict.fromkeys(
        ["2021-02-03", "2021-2-3", "2021/02/03", "  2021.2-03", "2021-02-03 10:00:00"],
        THIRD_OF_FEBRUARY,
    ),
    **dict.fromkeys(
        [
            None,
            "",
            "NA",
            "soon",
            "2021-02-30",
            "02/03/2021",
            "2021-02-031",
            "0000-01-01",
            "\t2021-02-03",
        ]
    ),
    **dict.fromkeys(["21-02-03", "2021--02-03", "1900-02-29", "２０２１-02-03"]),
    "0001-01-01": date(1, 1, 1),
    "1582-10-10": date(1582, 10, 10),
}
MONTH_FIRST_CASES = {
    **dict.fromkeys(["02/03/2021", "2-3-2021", " 2.03.2021 noon"], THIRD_OF_FEBRUARY),
    **dict.fromkeys(
        [None, "13/03/2021", "02/03/21", "02/03/20211", "2021-02-03", "01/01/0000"]
    ),
}
COURT_NAME_CASES = {
    "x_20220928_Elm County Circuit Court.csv": "Elm County Circuit Court",
    "x_Elm City Circuit Court.csv": "Unknown Court",
    "x_Queen Elm's County Circuit Court.csv": "Unknown Court",
    "x_County Court.csv": "Unknown Court",
    "Elm County Circuit Court.csv": "Unknown Court",
    None: None,
}


def assert_column_results(spark, column, expected):
    df = constant_table(spark, [(text,) for text in expected], "text string")
    assert pairs(df.withColumn("result", column), "text", "result") == expected


def test_parse_date(spark):
    assert_column_results(spark, parse_date("text"), YEAR_FIRST_CASES)
    assert_column_results(
        spark, parse_date("text", month_first=True), MONTH_FIRST_CASES
    )


def test_durations_ignore_daylight_saving(spark):
    start = datetime(2023, 3, 12, 1)
    end = datetime(2023, 3, 12, 4, 0, 0, 250)
    seconds = seconds_between(timestamp_literal(start), timestamp_literal(end))
    assert spark.range(1).select(seconds).first()[0] == Decimal("10800.00025")


def test_timezone_aware_timestamp_is_converted_to_utc(spark):
    timestamp = timestamp_literal(datetime.fromisoformat("2024-02-01T01:00:00+05:00"))
    assert spark.range(1).select(timestamp).first()[0] == datetime(2024, 1, 31, 20)


def test_parse_integer(spark):
    invalid = [
        None,
        "",
        "NA",
        "7.5",
        "7.0",
        "1e3",
        "\t7",
        "7\n",
        "+ 7",
        "٧",
        str(2**63),
    ]
    valid = {" 7 ": 7, "+007": 7, str(-(2**63)): -(2**63)}
    assert_column_results(spark, parse_integer("text"), valid | dict.fromkeys(invalid))


def test_percentage_rounds_half_up(spark):
    df = constant_table(
        spark, [(1, 32), (201, 20000), (2, 3), (0, 0)], "part bigint, whole bigint"
    )
    result = df.withColumn("share", percentage(col("part"), col("whole")))
    assert pairs(result, "whole", "share") == {32: 3.13, 20000: 1.01, 3: 66.67, 0: None}


def test_text_cleaning(spark):
    unchanged = {text: text for text in ["na", " NA", "N/A", " ", None]}
    assert_column_results(
        spark, null_if_missing("text"), {**unchanged, "NA": None, "": None}
    )
    assert_column_results(
        spark,
        null_if_missing("text", keep_empty=True),
        {**unchanged, "NA": None, "": ""},
    )
    assert_column_results(
        spark,
        normalize_text("text"),
        {"  café   co ": "CAFÉ CO", "a\tb": "A\tB", "  ": None, None: None},
    )
    assert_column_results(
        spark,
        parse_zip5("text"),
        {"01234": "01234", "01234-5678": "01234", "01234\n": None, "1234": None},
    )


def test_hashes(spark):
    buckets = {
        text: int(hashlib.md5((text or "").encode()).hexdigest()[:8], 16) % 100
        for text in ["1", "é", "", None]
    }
    assert_column_results(spark, sample_bucket("text"), buckets)
    collision_cases = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a", "null"),
        ('a","b', ""),
        ("a", 'b","'),
    ]
    df = constant_table(spark, collision_cases, "x string, y string")
    ids = df.select(fingerprint("x", "y"), derived_uuid("x", "y")).collect()
    assert (
        len({bytes(row[0]) for row in ids})
        == len({uuid.UUID(row[1]) for row in ids})
        == len(collision_cases)
    )


def assert_json_objects(spark, expected):
    df = constant_table(
        spark, [(text,) for text in expected], "text string"
    ).repartition(2)
    assert (
        pairs(with_json_objects(df, "result", "text", ["a", "b c"]), "text", "result")
        == expected
    )


def reference_json_objects(text):
    """Return the expected values for keys ``a`` and ``b c``, assuming neither holds an array or object."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(
            text, parse_int=str, parse_float=str, parse_constant=reject_constant
        )
    except ValueError:
        return None
    bool_strings = {True: "true", False: "false"}
    return [
        (
            tuple(
                bool_strings.get(element.get(key), element.get(key))
                for key in ("a", "b c")
            )
            if isinstance(element, dict)
            else None
        )
        for element in (value if isinstance(value, list) else [value])
    ]


def test_json_shapes(spark):
    invalid = ["", "NA", " ", "NaN", "{'a':'x'}", '{"a":', "[1,]"]
    invalid += [
        '{"a":"x"} more',
        '{"a":"x"}}',
        "1,2",
        "[1],[2]",
        "1],[2",
        '[1]],"z":[2',
    ]
    assert_json_objects(
        spark,
        {
            **dict.fromkeys([None, *invalid, '{"a":"x\t,"b c":"y"}', '{"a":01}']),
            **{
                scalar: [None]
                for scalar in ["null", "7", '"x"', '""', '"{\\"a\\":\\"x\\"}"']
            },
            " [ ] ": [],
            '{"a":"x","a":"y","A":"z"}': [("y", None)],
            '{"a":"x","a":null}': [(None, None)],
            '{"a":1.50,"b c":{"k": [true]}}': [("1.50", '{"k":[true]}')],
            '[{"a":"\\u00e9\\n"},3,null,[{"a":"x"}],{"b c":1.50}]': [
                ("é\n", None),
                None,
                None,
                None,
                (None, "1.50"),
            ],
        },
    )


def test_nested_json_values_preserve_number_formatting(spark):
    assert_json_objects(
        spark,
        {
            '{"a":{"b c":21201},"b c":12.50}': [('{"b c":21201}', "12.50")],
            '{"a":{"b c":21201},"b c":12}': [('{"b c":21201}', "12")],
            '{"a":[12345678.90]}': [("[12345678.90]", None)],
            '[1.0,{"a":[-0,1E3,"x:1.50,"],"b c":"\\"a\\":1.50}"}]': [
                None,
                ('[-0,1E3,"x:1.50,"]', '"a":1.50}'),
            ],
            **dict.fromkeys(['{"a":1.5,2:3}', '{"a":1.5,"b c":01}', '{"a":1.}']),
        },
    )


def test_fuzzed_json_matches_python_parser(spark):
    rng = random.Random(1)
    originals = [
        '[{"a":"x\\"y","b c":12},{"z":[1,{}],"a":true}]',
        '{"a":"p, q","b c":null}',
        '[{"a":"x"},7,"s",null]',
    ]
    expected = {}
    for _ in range(4000):
        text = rng.choice(originals)
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(["", *'"\\,:[]{} \t1x'])
                + text[offset + rng.randint(0, 2) :]
            )
        try:
            expected[text] = reference_json_objects(text)
        except TypeError:
            continue
    assert sum(value is not None for value in expected.values()) > 100
    assert_json_objects(spark, expected)


def test_sql_functions_match_column_functions(spark):
    register_functions(spark)
    assert_column_results(
        spark, expr("safe_to_date(text, 'YYYY-MM-DD')"), YEAR_FIRST_CASES
    )
    assert_column_results(
        spark, expr("safe_to_date(text, 'MM/DD/YYYY')"), MONTH_FIRST_CASES
    )
    assert_column_results(
        spark, expr("extract_court_from_filename(text)"), COURT_NAME_CASES
    )
    assert_column_results(
        spark, expr("nullif_na(text)"), {"NA": None, "": None, " ": " "}
    )
    assert_column_results(
        spark,
        expr("calculate_file_hash(text)"),
        {"é": hashlib.md5("é".encode()).hexdigest()},
    )
    invalid = dict.fromkeys([None, "", "NA", '{"a":1} more', "1,2", "{'a':1}"])
    assert_column_results(
        spark,
        expr("to_json(safe_json(text))"),
        {'{"a":1,"a":2}': '{"a":2}', "[]": "[]", **invalid},
    )
