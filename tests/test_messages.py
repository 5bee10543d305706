"""Tests for message encoding, parsing and validation. All malformed messages are synthetic."""

import json
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from saleslake.operators.bronze import build_bronze_rows
from saleslake.operators.messages import encode_sales, parse_sales, validate_messages
from saleslake.operators.quality import detect_schema_drift
from saleslake.schemas import PAYLOAD_SCHEMA
from tests.builders import at, make_df, make_message, make_messages_df, sale
from tests.compare import to_arrow_table, to_tuples, to_sorted_tuples

NON_SINGLE_OBJECT_MESSAGES = [
    None,
    b"",
    b"   ",
    b"null",
    b"42",
    b'"text"',
    b"[]",
    b"[%s]" % make_message(),
    b"[%s, %s]" % (make_message(), make_message()),
    b"{not json",
    b"{'vente_id': 1}",
    b'{"vente_id": 1,}',
    b'{"vente_id": 1, "montant": NaN}',
    make_message()[:-1],
    make_message()[:40],
    make_message() + b" and more",
    make_message() + make_message(),
    make_message() + b"," + make_message(),
    make_message() + b"," + make_message(timestamp="end of message"),
    make_message() + b',{"timestamp":"end of message"}] junk',
    make_message() + b"] junk",
    b'{"vente_id":1,"pays":"Nord\t,"montant":5}',
    make_message() + b",null]",
    make_message() + b",null] and more",
    b'{"vente_id": 1, "pays": "\xff\xfe"}',
]


def test_parse_returns_null_row_unless_message_is_single_json_object(spark):
    rows = to_tuples(parse_sales(make_messages_df(spark, *NON_SINGLE_OBJECT_MESSAGES)))
    assert dict(zip(NON_SINGLE_OBJECT_MESSAGES, rows, strict=True)) == dict.fromkeys(
        NON_SINGLE_OBJECT_MESSAGES, (None,) * len(PAYLOAD_SCHEMA)
    )


def test_json_object_validation_matches_python_parser_on_fuzzed_messages(spark):
    def is_json_object(message: bytes) -> bool:
        try:
            return isinstance(json.loads(message.decode()), dict)
        except ValueError:
            return False

    rng, fuzzed_messages = random.Random(11), []
    for _ in range(20_000):
        message = bytearray(make_message(livraison={"colis": [1, None]}))
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(message))
            noise = rng.choices(b"{}[]:,\"'\\ \t\n0.-ex\xff", k=rng.randint(0, 2))
            message[offset : offset + rng.randint(0, 2)] = noise
        fuzzed_messages.append(bytes(message))
    reasons = to_sorted_tuples(
        validate_messages(make_messages_df(spark, *fuzzed_messages)), "value", "reason"
    )
    assert [
        message
        for message, reason in reasons
        if is_json_object(message) == (reason == "not_json_object")
    ] == []


def test_parse_nulls_invalid_numeric_field_and_preserves_other_fields(spark):
    invalid_fields = [
        ("vente_id", "abc"),
        ("vente_id", 2**63),
        ("client_id", "7"),
        ("client_id", [7]),
        ("produit_id", {"id": 7}),
        ("quantite", 1.5),
        ("quantite", 2**31),
        ("quantite", True),
        ("montant", "12.5"),
        ("montant", "NaN"),
        ("montant", "Infinity"),
    ]
    rows = to_arrow_table(
        parse_sales(
            make_messages_df(
                spark,
                *(make_message(**{name: value}) for name, value in invalid_fields),
            )
        )
    )
    assert rows.to_pylist() == [
        json.loads(make_message(**{name: None})) for name, _ in invalid_fields
    ]


def test_parse_is_unaffected_by_key_order_whitespace_escaping_and_unknown_fields(spark):
    fields = {
        name: sale(client_nom="Zoé \U0001f600", vente_id=2**63 - 1)[name]
        for name in PAYLOAD_SCHEMA.names
    }
    json_variants = [
        json.dumps(fields),
        json.dumps(fields, ensure_ascii=False, sort_keys=True, separators=(",", ":")),
        "\n "
        + json.dumps(
            {"livraison": {"pays": "Sud", "colis": [1, {}]}, **fields, "PAYS": "Est"},
            indent=2,
        )
        + "\n",
    ]
    rows = to_arrow_table(
        parse_sales(make_messages_df(spark, *(text.encode() for text in json_variants)))
    )
    assert rows.to_pylist() == [fields] * len(json_variants)


def test_derives_event_time_and_partition_key_from_timestamp(spark):
    expected = {
        "2025-03-03 10:00:05": (at("10:00:05"), "2025-03-03"),
        "2025-03-03T10:00:05": (at("10:00:05"), "2025-03-03"),
        "2025-03-03T10:00:05.25": (at("10:00:05.25"), "2025-03-03"),
        "2025-03-03T01:00:05+02:00": (at("2025-03-02 23:00:05"), "2025-03-03"),
        "2025-03-09 02:30:00": (at("2025-03-09 02:30"), "2025-03-09"),
        "2025-02-30 10:00:00": (None, "2025-02-30"),
        "2025-03-03 25:00:00": (None, "2025-03-03"),
        "03/03/2025 10:00": (None, "03/03/2025"),
        "10:00:05": (None, "10:00:05"),
        "2025": (None, "2025"),
        "now": (None, "now"),
        "": (None, None),
        None: (None, None),
    }
    rows = build_bronze_rows(
        make_messages_df(spark, *(make_message(timestamp=text) for text in expected))
    )
    assert (
        dict(zip(expected, to_tuples(rows, "timestamp_event", "jour"), strict=True))
        == expected
    )


def test_rejection_reason_is_first_failed_validation_rule(spark):
    expected = {
        make_message(): None,
        make_message(quantite=5, montant=1, pays=None): None,
        make_message(timestamp="2025-03-03T10:00:05"): None,
        b"[]": "not_json_object",
        b"{}": "bad_id",
        make_message(produit_id="1", quantite=0): "bad_id",
        make_message(timestamp="2025-03-03 10:00", quantite=0): "bad_time",
        make_message(timestamp="2025-02-30 10:00:00"): "bad_time",
        make_message(timestamp=20250303): "bad_time",
        make_message(quantite=6, montant=0): "bad_quantity",
        make_message(quantite=2.0): "bad_quantity",
        make_message(montant=0): "bad_amount",
        make_message(montant="5"): "bad_amount",
    }
    assert (
        dict(
            to_tuples(
                validate_messages(make_messages_df(spark, *expected)), "value", "reason"
            )
        )
        == expected
    )


def test_schema_drift_reports_json_type_of_each_top_level_field(spark):
    messages = [
        b'{"pays": "5", "a": 5, "a\\"b": "x\\\\", "nested": {"inner": 1}}',
        b'{"pays": null, "\\u0061": [1], "a": false, "big": 1e999}',
        b"{}",
        b"{}",
        *NON_SINGLE_OBJECT_MESSAGES,
    ]
    assert to_sorted_tuples(
        detect_schema_drift(make_messages_df(spark, *messages)),
        "field_name",
        "json_type",
        "in_schema",
        "share",
    ) == [
        ("a", "boolean", False, 0.25),
        ("a", "number", False, 0.25),
        ('a"b', "string", False, 0.25),
        ("big", "number", False, 0.25),
        ("nested", "object", False, 0.25),
        ("pays", "null", True, 0.25),
        ("pays", "string", True, 0.25),
    ]


_VALUE_STRATEGIES = {
    "bigint": st.integers(-(2**63), 2**63 - 1),
    "int": st.integers(-(2**31), 2**31 - 1),
    "double": st.floats(allow_nan=False, allow_infinity=False),
    "string": st.text(),
}
_PAYLOAD_STRATEGY = st.fixed_dictionaries(
    {
        f.name: st.none() | _VALUE_STRATEGIES[f.dataType.simpleString()]
        for f in PAYLOAD_SCHEMA
    }
)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(_PAYLOAD_STRATEGY, min_size=3, max_size=15))
def test_payloads_round_trip_through_encode_and_parse(spark, payloads):
    encoded = encode_sales(make_df(spark, PAYLOAD_SCHEMA, payloads))
    assert [json.loads(text) for (text,) in to_tuples(encoded)] == payloads
    assert to_arrow_table(parse_sales(encoded)).to_pylist() == payloads
