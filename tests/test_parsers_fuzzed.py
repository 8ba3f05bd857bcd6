"""Fuzz the strict parsers against pure-Python references using randomly mutated synthetic input."""

import json
import math
import random
import re
from datetime import UTC, datetime
from decimal import Decimal

from creditloom.execution import create_local_dataframe
from creditloom.functions.features import (
    BASE_FEATURES,
    MODEL_FEATURES,
    INTEGER_FEATURES,
)
from creditloom.functions.numbers import parse_number, parse_integer
from creditloom.functions.text_formats import csv_cells
from creditloom.functions.times import parse_time
from creditloom.sources.requests import parse_batches, parse_records
from tests.odd_tables import EDGE_CASE_RECORDS, body
from tests.support import apply_column_function

JSON_FRAGMENTS = [
    *'"\\{}[],: \t\n0.e-',
    "null",
    "true",
    '""',
    '\\"',
    "\\u0022",
    '{"end":true}',
    "é",
]


def mutate_texts(seed_texts, fragments, count=4000):
    """Generate strings with up to three insertions, deletions or replacements, half of them near the end."""
    rng, texts = random.Random(3), []
    for _ in range(count):
        text = rng.choice(seed_texts)
        for _ in range(rng.randrange(4)):
            pos = rng.randint(rng.choice([0, max(len(text) - 2, 0)]), len(text))
            text = (
                text[:pos]
                + rng.choice(["", *fragments])
                + text[pos + rng.randrange(2) :]
            )
        texts.append(text)
    return texts


def parse_finite_number(text):
    match = re.fullmatch(r" *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *", text, re.ASCII)
    return float(text) if match and math.isfinite(float(text)) else None


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None


def verdict_on(record):
    """Return a decoded record's validation errors, or its customer ID and features if it is valid."""
    if not isinstance(record, dict):
        return [("body", "malformed")]
    errors, values = [], []
    for name in ("CustomerId", *MODEL_FEATURES):
        raw_value = record.get(name)
        if name == "CustomerId":
            value = raw_value if isinstance(raw_value, str) else None
        else:
            value = (
                float(raw_value)
                if isinstance(raw_value, bool)
                else parse_finite_number(str(raw_value))
            )
        if raw_value is None and name in ("CustomerId", *BASE_FEATURES):
            errors.append((name, "missing"))
        elif raw_value is not None and (
            value is None or (name in INTEGER_FEATURES and value % 1)
        ):
            errors.append((name, "wrong_type"))
        values.append(value)
    return errors or values


def get_parse_result(row):
    return row.faults or [row[name] for name in ("customer_id", *MODEL_FEATURES)]


def test_parse_records_matches_reference(spark):
    requests_df = create_local_dataframe(
        spark, zip(mutate_texts(EDGE_CASE_RECORDS, JSON_FRAGMENTS)), "body string"
    )
    for row in parse_records(requests_df.repartition(4)).collect():
        assert get_parse_result(row) == verdict_on(
            parse_strict_json(row.body)
        ), row.body


def test_parse_batches_matches_reference(spark):
    seed_texts = [
        f'{{"customers": [{record}, {body()}]}}' for record in EDGE_CASE_RECORDS
    ]
    texts = mutate_texts(
        [*seed_texts, '{"customers": 1, "customers": [[], {}]}'], JSON_FRAGMENTS
    )
    parsed_df = parse_batches(
        create_local_dataframe(spark, enumerate(texts), "batch_id bigint, body string")
    )
    actual = {}
    for row in parsed_df.orderBy("item_no").collect():
        actual.setdefault(row.batch_id, []).append(
            row.batch_problem or get_parse_result(row)
        )
    for batch_id, text in enumerate(texts):
        batch = parse_strict_json(text)
        customers = batch.get("customers") if isinstance(batch, dict) else None
        expected = (
            [*map(verdict_on, customers)]
            if isinstance(customers, list)
            else ["unreadable"]
        )
        assert actual[batch_id] == (expected or ["empty"]), text


def test_csv_cells_matches_reference(spark):
    def reference_csv_cells(line):
        cells, state = [""], "start"
        for character in line:
            if character == '"' and state != "bare":
                cells[-1] += '"' if state == "closed" else ""
                state = "closed" if state == "quoted" else "quoted"
            elif character == "," and state != "quoted":
                cells, state = [*cells, ""], "start"
            elif character == '"' or state == "closed":
                return None
            else:
                cells[-1] += character
                state = "bare" if state == "start" else state
        return None if state == "quoted" else cells

    lines = mutate_texts(
        ['a,"b,""c""",,"",\\', "a,b", '"""",""'], ['"', ",", " ", "\r", "é", '""']
    )
    assert apply_column_function(spark, csv_cells, lines) == [
        reference_csv_cells(line) for line in lines
    ]


def test_number_parsers_match_reference(spark):
    def reference_parse_integer(text):
        if parse_finite_number(text) is None or not -(2**31) <= Decimal(text) < 2**31:
            return None
        return int(Decimal(text)) if Decimal(text) == int(Decimal(text)) else None

    texts = mutate_texts(
        ["2147483647", "-2147483648", "12.50e1", "0.0", "3e-0"], [*"0159 .e+-d\t"]
    )
    assert apply_column_function(spark, parse_number, texts) == [
        parse_finite_number(text) for text in texts
    ]
    integers = apply_column_function(
        spark, lambda text: parse_integer(text, "int"), texts
    )
    assert integers == [reference_parse_integer(text) for text in texts]


def test_parse_time_matches_reference(spark):
    def reference_parse_time(text):
        match = re.fullmatch(
            r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(Z|[+-](\d\d:[0-5]\d))?)?", text
        )
        if not match or (match[3] or "") > "14:00" or not 1678 <= int(text[:4]) <= 2261:
            return None
        try:
            local_time = datetime(*map(int, re.findall(r"\d+", text[:19])))
        except ValueError:
            return None
        tz = datetime.strptime(match[2] or "Z", "%z").tzinfo
        return local_time.replace(tzinfo=tz).astimezone(UTC).replace(tzinfo=None)

    seed_texts = ["2024-02-29", "1900-02-28 23:59:59", "2000-12-31T00:00:00-13:45"]
    texts = mutate_texts([*seed_texts, "1678-01-01T10:10:10Z"], [*"01234569 -:+TZ\n"])
    assert apply_column_function(spark, parse_time, texts) == [
        reference_parse_time(text) for text in texts
    ]
