"""Test that each distinct blob is scanned once per rule version. All credentials here are fake."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from lotbook.llm.secret_scan import (
    FORMAT_RULES,
    GENERIC_RULES,
    BlobScanStore,
    SecretRule,
)
from lotbook.operators.skew import MAX_BROADCAST_BYTES, MIN_BLOCK_ROWS
from lotbook.session import materialize
from tests.llm.brute_force import generic_secrets
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, documents
from tests.support.faults import InjectedFailure, stop_at_commit

# These and all other keys below are fake test values.
HEX = "0123456789abcdef01234567"
ACCESS = "AKIA" + "MADEUP00" * 2
TEXTS = [
    f'🙂é TOKEN = "{HEX}" and {ACCESS}',
    f"{HEX[1:]} {HEX.upper()} {ACCESS[:-1]} AKIA{ACCESS}",
    "password=12345 passwd: 123456 Api_Key':'made-up apikey\t=made-up",
    "secret=token=made-up",
    "secret=token =made-up",
    "toKen=made-up ſecret=made-up",
    f"{'filler ' * 200_000}{HEX}",
]


def count_scanned_pairs(store):
    return store.table.read().agg(F.sum(size("versions"))).first()[0]


def test_findings_match_brute_force_and_propagate_to_duplicates(
    spark, tmp_path, any_room
):
    texts = [*TEXTS, *EDGE_CASE_TEXTS, *[TEXTS[0]] * 60]
    store = BlobScanStore(spark, str(tmp_path), GENERIC_RULES)
    rows = collect_sorted_by_id(store.scan(documents(spark, texts)))
    findings = [[tuple(secret.values()) for secret in row["secrets"]] for row in rows]
    assert findings == list(map(generic_secrets, texts))
    assert count_scanned_pairs(store) == 3 * len({text or "" for text in texts})


def test_non_broadcast_join_is_salted_and_does_not_shuffle_text(
    spark, tmp_path, settings, capsys
):
    no_broadcast_conf = {
        MAX_BROADCAST_BYTES: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    settings({**no_broadcast_conf, MIN_BLOCK_ROWS: "20"})
    docs_df = materialize(
        documents(spark, [HEX] * 60 + ["clean"]).select("doc_id", "text")
    )
    BlobScanStore(spark, str(tmp_path)).scan(docs_df).select(
        "doc_id", "secrets"
    ).explain("formatted")
    shuffle_inputs = " ".join(
        re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    )
    assert "_salt#" in shuffle_inputs
    assert "text#" not in shuffle_inputs and "file#" not in shuffle_inputs


def test_scans_only_new_blobs_and_changed_rules(spark, tmp_path):
    pin_rule = SecretRule("pin", r"pin \d{4}")
    longer_pin_rule = SecretRule("pin", r"pin \d{6}")
    history = ["pin 1234", "pin 123456", "pin 1234", HEX]

    def scan(n_revisions, *rules):
        store = BlobScanStore(spark, str(tmp_path), (GENERIC_RULES[2], *rules))
        rows = collect_sorted_by_id(store.scan(documents(spark, history[:n_revisions])))
        return [
            [secret["end"] for secret in row["secrets"]] for row in rows
        ], count_scanned_pairs(store)

    with stop_at_commit(str(tmp_path)), pytest.raises(InjectedFailure):
        scan(2, pin_rule)
    assert scan(2, pin_rule) == ([[8], [8]], 4)
    assert scan(4, pin_rule) == ([[8], [8], [8], [24]], 6)
    assert scan(4, longer_pin_rule) == ([[], [10], [], [24]], 9)
    assert scan(4, pin_rule) == ([[8], [8], [8], [24]], 9)


def test_redaction_merges_overlapping_spans_and_covers_all_formats(spark, tmp_path):
    keys = [
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
        "ghp_" + "X" * 36,
        "xoxb-" + "X" * 12,
        "sk_live_" + "X" * 16,
        "AIza" + "X" * 35,
        "eyJ{0}.eyJ{0}.{0}".format("X" * 8),
        "https://user:made-up@",
    ]
    assert all(
        list(rule.spans(key)) for rule, key in zip(FORMAT_RULES, keys, strict=True)
    )
    docs_df = documents(
        spark, [TEXTS[0], " é ".join(keys), None, "clean"], [1, 2, 3, None]
    )
    redacted_df = BlobScanStore(spark, str(tmp_path)).redact(docs_df, "#")
    assert redacted_df.dtypes == docs_df.dtypes
    expected = ['🙂é #" and #', " é ".join("#" * len(keys)), None, "clean"]
    assert [row["text"] for row in collect_sorted_by_id(redacted_df)] == expected
