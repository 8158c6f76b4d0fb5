"""Compare JSON record parsing with Python's json module. The malformed bodies are synthetic."""

import json
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta

import pytest

from gatemeter.functions.prompts import FALLBACK_CATEGORY, KEYWORD_RULES
from gatemeter.plans import ingestion, streams
from gatemeter.sources.json_records import load_records
from gatemeter.sources.schemas import LOG_SCHEMA
from tests.support import assert_rows_equal, read_table_rows, values, write_tables

ISO_TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?", re.A
)
ACCEPTED_PYTHON_TYPES = {
    "timestamp": {str},
    "string": {str},
    "int": {int},
    "double": {int, float},
}
VALID_JSON_FIELDS = {
    "timestamp": '"2025-06-01T10:00:00Z"',
    "user_id": '"ann"',
    "cost": "0.5",
    "model": '"big"',
    "input_tokens": "1",
    "output_tokens": "2",
    "query_text": '"fix it"',
}


def make_json_body(**overrides):
    fields = [
        f'"{name}": {text}'
        for name, text in (VALID_JSON_FIELDS | overrides).items()
        if text
    ]
    return "{" + ", ".join(fields) + "}"


EDGE_CASE_BODIES = [
    *[
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "plain words",
        "{}",
        "[]",
        f"[{make_json_body()}]",
    ],
    *[
        make_json_body() + suffix
        for suffix in (
            "",
            " \n",
            "x",
            "}",
            "]",
            "] 1",
            ",",
            make_json_body(),
            f",{make_json_body()}",
        )
    ],
    *[
        make_json_body()[:-1],
        make_json_body()[:-1] + ",}",
        make_json_body().replace('"', "'"),
        make_json_body() + ',{"":1}]',
    ],
    *[
        make_json_body(cost=text)
        for text in ("1", "-0.0", "1e-7", "1E400", "12345678901234567890123")
    ],
    *[
        make_json_body(cost=text)
        for text in ('"0.5"', "NaN", '"NaN"', "Infinity", "true", "null", "", ".5")
    ],
    make_json_body(cost="0.1234567890123456789012345678901234567890123"),
    *[
        make_json_body(input_tokens=text)
        for text in ("2147483647", "-2147483648", "-0", "2147483648")
    ],
    *[
        make_json_body(input_tokens=text)
        for text in ("1.0", "1e2", '"1"', "01", "[1]", "9" * 30)
    ],
    *[
        make_json_body(status=text)
        for text in ("null", '""', "7", "false", "{}", '["success"]', '"null"')
    ],
    *[
        make_json_body(query_text=text)
        for text in (r'"\u0046IX \ud83d\ude42"', '"é🙂"', '"a\tb"', "3")
    ],
    *[
        make_json_body(timestamp=text)
        for text in ("1748772000", '"2025-06-01"', '"2025-02-30 00:00:00"')
    ],
    make_json_body(extra='{"cost": "x", "deep": [{"k": 1, "k": 2}]}', Cost='"ignored"'),
    make_json_body(
        total_tokens="99", cost_per_1k_tokens="1", quality_score="7", user_id='" Ann "'
    ),
    make_json_body(model="", Model='"big"'),
    make_json_body().replace('"model"', r'"\u006dodel"'),
]


def parse_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def coerce_field_value(field, value):
    target_type = field.dataType.simpleString()
    if value is None and field.nullable:
        return None
    if type(value) not in ACCEPTED_PYTHON_TYPES[target_type] or (
        target_type == "int" and not -(2**31) <= value < 2**31
    ):
        raise ValueError(field.name)
    if target_type == "timestamp":
        timestamp = datetime.fromisoformat(value)
        timestamp = timestamp.replace(tzinfo=timestamp.tzinfo or UTC)
        if not ISO_TIMESTAMP_PATTERN.fullmatch(value) or abs(
            timestamp.utcoffset()
        ) > timedelta(hours=18):
            raise ValueError(field.name)
        return timestamp
    return float(value) if target_type == "double" else value


def classify_prompt(text):
    for category, keywords in KEYWORD_RULES.items():
        if re.search("|".join(keywords), text.lower()):
            return category
    return FALLBACK_CATEGORY


@pytest.fixture(scope="module")
def tricky_dir(spark, tmp_path_factory):
    rows = [{"record_id": i, "body": text} for i, text in enumerate(EDGE_CASE_BODIES)]
    return write_tables(tmp_path_factory.mktemp("tricky"), log_records=rows)


@pytest.fixture(params=["tricky_dir", "awkward_dir", "sample_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_accepted_records_match_python_parser(spark, folder):
    expected = []
    for row in read_table_rows(folder, "log_records"):
        fields = parse_json_object(row["body"])
        try:
            expected.append(
                (
                    row["record_id"],
                    *(coerce_field_value(f, fields.get(f.name)) for f in LOG_SCHEMA),
                )
            )
        except ValueError:
            continue
    assert_rows_equal(ingestion.load_log_records(spark, folder), expected)


def test_spend_per_category(spark, folder):
    costs_by_category = defaultdict(list)
    for row in read_table_rows(folder, "log_records"):
        fields = parse_json_object(row["body"])
        text = fields.get("query_text")
        cost = fields.get("cost")
        if type(text) is str and type(cost) in ACCEPTED_PYTHON_TYPES["double"]:
            costs_by_category[classify_prompt(text)].append(float(cost))
    expected = [
        (category, len(costs), sum(costs))
        for category, costs in costs_by_category.items()
    ]
    assert_rows_equal(streams.stream_category_spend(spark, folder), expected)


def test_rejected_records_include_body_and_reason(spark, tmp_path):
    expected_reasons = {
        "[1]": "not one JSON object",
        make_json_body(cost="", model="null"): "missing cost, missing model",
        make_json_body(
            timestamp='"soon"', latency_ms="1.5"
        ): "invalid timestamp, invalid latency_ms",
    }
    records = [
        {"record_id": i, "body": text}
        for i, text in enumerate([*expected_reasons, make_json_body()])
    ]
    accepted_df, rejected_df = load_records(
        spark, str(tmp_path / "loaded"), records=records
    )
    assert values(accepted_df, "record_id") == [(3,)]
    assert dict(values(rejected_df, "body", "reason")) == expected_reasons


def test_load_records_raises_without_input(spark, tmp_path):
    with pytest.raises(ValueError, match="path"):
        load_records(spark, str(tmp_path / "loaded"))
