"""Tests for decoding quote responses into price bars and security metadata."""

import json
from dataclasses import replace

import pytest

from lotbook.conventions import SINGAPORE
from lotbook.operators.bars import deduplicate_bars
from lotbook.operators.responses import (
    SESSION_BOUNDS,
    decode_responses,
    explode_bars,
    validate_responses,
)
from lotbook.operators.securities import describe_securities, build_security_versions
from lotbook.sources.files import write_landing_files, read_payloads
from tests.support.build import (
    make_chart_body,
    make_chart_result,
    collect_column,
    day,
    make_df,
    make_payload,
    collect_sorted_tuples,
)
from tests.support.compare import assert_same_rows

RESULT = make_chart_result(closes={2: 1.0, 3: None})
QUOTE = RESULT["indicators"]["quote"][0]
INVALID_QUOTES = (
    None,
    [],
    [None, QUOTE],
    [{**QUOTE, "low": None}],
    [{**QUOTE, "volume": [1]}],
)
VALID_BODY = make_chart_body(RESULT)

# Synthetic response bodies, deliberately malformed to trigger each reject reason (None = accepted).
BODIES_BY_REASON = {
    "bad_json": [
        *(
            None,
            "",
            "null",
            "5",
            "<html></html>",
            VALID_BODY[:-1],
            VALID_BODY[:200],
            VALID_BODY + "x",
            VALID_BODY + "}",
        ),
        *(
            VALID_BODY + VALID_BODY,
            f"{VALID_BODY},{{}}",
            f"[{VALID_BODY}]",
            VALID_BODY.replace('"', "'"),
        ),
        VALID_BODY.replace("null", "NaN"),
        *(f'{VALID_BODY},{{"end_of_body":{marker}}}]}} junk' for marker in ("true", 0)),
    ],
    "no_result": [
        "{}",
        '{"chart":null}',
        '{"chart":{"result":[]}}',
        make_chart_body(None),
    ],
    "no_symbol": [
        make_chart_body({}),
        make_chart_body({**RESULT, "meta": {"symbol": None}}),
    ],
    "no_timestamps": [
        make_chart_body({**RESULT, "timestamp": timestamps})
        for timestamps in (None, [], [1, None])
    ],
    "short_quotes": [
        make_chart_body({**RESULT, "indicators": {"quote": quotes}})
        for quotes in INVALID_QUOTES
    ],
    None: [
        make_chart_body({**RESULT, "timestamp": [1, 2**62]}),
        f"\n {json.dumps(json.loads(VALID_BODY), indent=1, sort_keys=True)}\r\n",
        make_chart_body({**RESULT, "extra": [{"a": 1}], "meta": {"symbol": "AAA"}}),
        make_chart_body(
            {**RESULT, "indicators": {"quote": [{**QUOTE, "open": [1, 2, 3]}]}}
        ),
    ],
}


@pytest.fixture(scope="module")
def odd_payloads(spark):
    bodies = [body for group in BODIES_BY_REASON.values() for body in group]
    return make_df(
        spark, "chart_payloads", [make_payload(body=body) for body in bodies]
    )


@pytest.fixture(scope="module")
def fx_response(spark):
    """Decoded FX response whose last two timestamps share a date in UTC+8, but not in UTC."""
    result = make_chart_result("SGD=X", {1: 1.25, 2: None, 3: 1.5})
    result["timestamp"] = [1704153600, 1704229200, 1704240000]
    payloads = [make_payload("SGD=X", body=make_chart_body(result))]
    return decode_responses(make_df(spark, "chart_payloads", payloads))


def test_reject_reasons(odd_payloads):
    validated_df = validate_responses(
        decode_responses(odd_payloads.union(odd_payloads))
    )
    expected = [reason for reason, bodies in BODIES_BY_REASON.items() for _ in bodies]
    assert collect_column(validated_df, "reject_reason", "payload_id") == expected
    has_symbol = [
        reason in (None, "no_timestamps", "short_quotes") for reason in expected
    ]
    assert [
        symbol is not None
        for symbol in collect_column(validated_df, "symbol", "payload_id")
    ] == has_symbol
    assert collect_column(validated_df, "bar_count", "payload_id") == [
        0 if reason else 2 for reason in expected
    ]


def test_out_of_range_timestamp_is_rejected_with_specific_reason(spark):
    periods = dict.fromkeys(("pre", "regular", "post"), {"start": 1, "end": -(2**63)})
    body = make_chart_body(
        {**make_chart_result(currentTradingPeriod=periods), "timestamp": [2**62]}
    )
    decoded_df = decode_responses(
        make_df(spark, "chart_payloads", [make_payload(body=body), make_payload("BBB")])
    )
    expected_reasons = [(None,), ("time_out_of_range",)]
    assert collect_sorted_tuples(decoded_df, "bars_problem") == expected_reasons
    assert [row.symbol for row in explode_bars(decoded_df).collect()] == ["BBB"]
    assert collect_sorted_tuples(
        describe_securities(decoded_df), "reject_reason", "pre_end_time_utc8"
    ) == [
        (None, 2230),
        ("time_out_of_range", None),
    ]


def test_payloads_round_trip_through_landing_files(spark, odd_payloads, tmp_path):
    write_landing_files(odd_payloads, f"{tmp_path}/x", "json")
    assert_same_rows(read_payloads(spark, f"{tmp_path}/x"), odd_payloads)


def test_bar_dates_use_configured_time_zone(fx_response):
    bars_df = explode_bars(fx_response)
    assert collect_sorted_tuples(
        bars_df, "origin.pos", "symbol", "timestamp", "close"
    ) == [
        (0, "USD/SGD", day(2), 1.25),
        (1, "USD/SGD", day(3), None),
        (2, "USD/SGD", day(3), 1.5),
    ]
    assert collect_sorted_tuples(deduplicate_bars(bars_df), "timestamp", "close") == [
        (day(2), 1.25),
        (day(3), 1.5),
    ]
    utc_bars_df = explode_bars(fx_response, replace(SINGAPORE, time_zone="UTC"))
    assert collect_sorted_tuples(utc_bars_df, "timestamp") == [
        (day(2),),
        (day(2),),
        (day(3),),
    ]


@pytest.mark.parametrize(
    ("legacy", "codes"),
    [
        (True, (2222, 505, 1717, 2230, 500, 900)),
        (False, (2230, 500, 1700, 2230, 500, 900)),
    ],
)
def test_session_codes(fx_response, legacy, codes):
    securities_df = describe_securities(
        fx_response, replace(SINGAPORE, legacy_session_codes=legacy)
    )
    session_cols = [f"{bound}_time_utc8" for bound in SESSION_BOUNDS]
    assert collect_sorted_tuples(securities_df, "sec_id", *session_cols) == [
        ("SGD=X", *codes)
    ]


def test_reverting_to_earlier_attributes_creates_new_version(spark, any_blocks):
    currencies = ["SGD"] * 3 + [None] * 4 + ["SGD"] * 3
    payloads = [
        make_payload(
            fetched=i, body=make_chart_body(make_chart_result(currency=currency))
        )
        for i, currency in enumerate(currencies)
    ]
    versions_df = build_security_versions(
        decode_responses(make_df(spark, "chart_payloads", payloads[::-1]))
    )
    assert collect_sorted_tuples(
        versions_df, "version", "currency", "valid_from", "valid_to", "cur_ind"
    ) == [
        (1, "SGD", day(200), day(203), 0),
        (2, None, day(203), day(207), 0),
        (3, "SGD", day(207), None, 1),
    ]
