"""Incrementally scan all file versions for secrets, once per distinct content and rule version.

Each distinct text is a *blob*, identified by its SHA-256 hash. A scan store records which blobs
have been scanned with which rule versions, along with the findings. Each run scans only new (blob,
rule version) pairs and joins the findings back to all rows with that content. The store contains
only the offsets of secrets, never their values.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    flatten,
    inline,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from lotbook.llm.texts import BATCH_BYTES, text_bytes, text_or_empty
from lotbook.operators.skew import fits_broadcast, join_lookup
from lotbook.session import limit_arrow_batches, materialize
from lotbook.sources.table import Table


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret.

    Attributes:
        kind: The name under which findings are reported.
        pattern: A regular expression compatible with both Python and RE2. Each leftmost,
            non-overlapping match is reported in full as a finding.
        min_value: If set, the minimum length of the last capture group for a match to count.
    """

    kind: str
    pattern: str
    min_value: int = 0

    @property
    def version(self) -> int:
        """A hash of the rule definition, so that any edit triggers a rescan."""
        digest = hashlib.sha256(
            f"{self.kind}\0{self.pattern}\0{self.min_value}".encode()
        ).digest()
        return int.from_bytes(digest[:8], "big", signed=True)

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the findings in ``text`` as half-open ranges of code point offsets."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if not self.min_value or len(match.groups("")[-1]) >= self.min_value:
                yield match.span()


# Provider-agnostic secret patterns.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_value=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]+-----)?",
    ),
    SecretRule("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("jwt", r"\beyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule(
        "url_password",
        r"\b(?:https?|ftp|postgres(?:ql)?|mysql|redis)://[^\s:/@]+:[^\s/@]+@",
    ),
)
DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES

_FINDINGS_SCHEMA = "array<struct<version:long, start:int, end:int>>"
_FINDING_ARROW_TYPE = pa.struct(
    {"version": pa.int64(), "start": pa.int32(), "end": pa.int32()}
)


class BlobScanStore:
    """Scan results persisted at ``location``. An interrupted run leaves the store unchanged.

    Methods take a DataFrame with a ``text`` column; null is treated as empty. Other columns, such
    as path and revision, pass through. Duplicate rows are scanned once but each is reported.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ):
        schema = StructType.fromDDL(
            f"blob binary, versions array<long>, findings {_FINDINGS_SCHEMA}"
        )
        self.table = Table(spark, location, schema)
        self.rules = tuple(dict.fromkeys(rules))

    def scan(self, files: DataFrame) -> DataFrame:
        """Update the store and add a ``secrets`` column with the findings of the current rules.

        Findings are structs of ``kind``, ``start`` and ``end``, ordered by start and then by rule.
        An existing ``secrets`` column is replaced.
        """
        scanned_files = self._with_secrets(files.drop("secrets"))
        return scanned_files.select("file.*", "secrets")

    def redact(self, files: DataFrame, placeholder: str = "[REDACTED]") -> DataFrame:
        """Like :meth:`scan`, but replace each contiguous span of secrets in ``text``."""
        redacted_text = _redact_secrets(col("file.text"), col("secrets"), placeholder)
        redacted_file = col("file").withField("text", redacted_text).alias("file")
        return self._with_secrets(files).select(redacted_file).select("file.*")

    def record(self, files: DataFrame) -> None:
        """Scan new (blob, rule version) pairs and append the results to the store."""
        limit_arrow_batches(files.sparkSession, BATCH_BYTES)
        blobs = files.select(
            _content_hash().alias("blob"), text_bytes().alias("content")
        )
        if self.table.version:
            unseen = materialize(self._unseen(blobs))
            if unseen.isEmpty():
                return
            # Usually few blobs are new, so a broadcast semi join avoids shuffling the other texts.
            if fits_broadcast(unseen):
                blobs = blobs.join(broadcast(unseen), "blob", "semi")
            pending_blobs = blobs.dropDuplicates(["blob"]).join(unseen, "blob")
        else:
            pending_blobs = blobs.dropDuplicates(["blob"]).withColumn(
                "versions", self._versions()
            )
        rules = self.rules

        def scan_blobs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (_scan_blobs(batch, rules) for batch in batches)

        self.table.append(pending_blobs.mapInArrow(scan_blobs, self.table.schema))

    def _versions(self) -> Column:
        return lit([rule.version for rule in self.rules]).cast("array<long>")

    def _unseen(self, blobs: DataFrame) -> DataFrame:
        scans_by_blob = self.table.read().groupBy("blob")
        scan_history = scans_by_blob.agg(
            flatten(collect_list("versions")).alias("seen")
        )
        pending_versions = array_except(self._versions(), coalesce("seen", array()))
        blobs_with_history = (
            blobs.select("blob").distinct().join(scan_history, "blob", "left")
        )
        return blobs_with_history.select(
            "blob", pending_versions.alias("versions")
        ).filter(size("versions") > 0)

    def _with_secrets(self, files: DataFrame) -> DataFrame:
        self.record(files)
        rule_position = array_position(self._versions(), col("version")).cast("int")
        kind = element_at(lit([rule.kind for rule in self.rules]), rule_position).alias(
            "kind"
        )
        sorted_findings = sort_array(
            collect_set(struct("start", rule_position.alias("rule"), kind, "end"))
        )
        secrets = transform(
            sorted_findings,
            lambda finding: struct(
                *(finding[n].alias(n) for n in ("kind", "start", "end"))
            ),
        )
        findings = (
            self.table.read()
            .select("blob", inline("findings"))
            .filter(rule_position > 0)
        )
        hashed_files = files.select(
            _content_hash().alias("blob"), struct("*").alias("file")
        )
        joined = join_lookup(
            hashed_files,
            findings.groupBy("blob").agg(secrets.alias("secrets")),
            ["blob"],
        )
        return joined.select("file", coalesce("secrets", array()).alias("secrets"))


def _content_hash() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _scan_blobs(batch: pa.RecordBatch, rules: Sequence[SecretRule]) -> pa.RecordBatch:
    """Prefilter blobs with one combined regex, then run individual rules on those that match."""
    rules_by_version = {rule.version: rule for rule in rules}
    pending_rules = [
        rules_by_version[version]
        for version in batch["versions"].flatten().unique().to_pylist()
    ]
    texts = batch["content"].cast(pa.string())
    has_match = pc.match_substring_regex(
        texts, "|".join(f"(?:{rule.pattern})" for rule in pending_rules)
    )
    findings = [[] for _ in range(len(batch))]
    for row in np.flatnonzero(has_match.to_numpy(zero_copy_only=False)):
        text = texts[row].as_py()
        for version in batch["versions"][row].as_py():
            findings[row] += [
                (version, *span) for span in rules_by_version[version].spans(text)
            ]
    scanned_blobs = batch.select(["blob", "versions"])
    return scanned_blobs.append_column(
        "findings", pa.array(findings, pa.list_(_FINDING_ARROW_TYPE))
    )


def _redact_secrets(text: Column, secrets: Column, placeholder: str) -> Column:
    """Redact in a Python UDF for O(1) string indexing, sending it only the texts with secrets."""

    def mask_spans(plaintext: str, spans: list[dict]) -> str:
        segments, last_end = [], -1
        for span in spans:
            if span["start"] > last_end:
                segments.append(plaintext[max(last_end, 0) : span["start"]])
            last_end = max(last_end, span["end"])
        return placeholder.join([*segments, plaintext[last_end:]])

    @arrow_udf("string")
    def mask_secrets(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [raw and mask_spans(raw.decode(), row_spans) for raw, row_spans in rows],
            pa.string(),
        )

    return coalesce(
        mask_secrets(when(size(secrets) > 0, text_bytes(text)), secrets), text
    )
