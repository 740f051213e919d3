"""Secrets in the versions of files, found once per content.

Every version is addressed by the SHA-256 of its text. A ledger table records
which contents were scanned with which version of which rule, and what was
found, so a run scans only contents and rule versions it has not seen, however
many paths and versions share them. Findings are then joined back to every
path that has the content.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jewelcase.session import new_work_dir


@dataclass(frozen=True)
class Rule:
    """A kind of secret: what to look for, and the shortest secret that counts.

    ``group`` is the part of a match that has to have ``least`` characters.
    Raise ``version`` with every change, so that known contents are scanned again.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    version: int = 1


#: A private key up to its end line. If another block begins first or the text
#: stops, as in a cut-off key, the header and base64 lines that follow.
KEY_BLOCK = (
    r"-----BEGIN ((?:[A-Z]+ )*PRIVATE KEY)-----"
    r"(?:[^-]*+(?:-(?!----(?:BEGIN |END \1-----))[^-]*+)*+-----END \1-----"
    r"|(?:(?:\s|\\[rn])+(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+"
    r"(?:(?:(?:\s|\\[rn])+[A-Za-z0-9+/]{32,}+=*+)++(?:(?:\r?\n|\\r|\\n)+[A-Za-z0-9+/]++=*+(?![^\s\\\"']))?)?)"
)

RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{32,}"),
    Rule("key_block", KEY_BLOCK, version=2),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", version=2),
)

LEDGER = "content string, scanned array<string>, findings array<struct<rule:string,kind:string,begin:int,end:int>>"


def _name(rule: Rule) -> str:
    return f"{rule.kind}@{rule.version}"


def _scan(batches: Iterable[pa.RecordBatch], rules: tuple[Rule, ...]) -> Iterator[pa.RecordBatch]:
    compiled = {_name(r): (r, re.compile(r.pattern, re.ASCII)) for r in rules}
    finding = pa.struct([("rule", pa.string()), ("kind", pa.string()), ("begin", pa.int32()), ("end", pa.int32())])
    for batch in batches:
        results = []
        for text, missing in zip(batch.column("text"), batch.column("missing")):
            text, found = text.as_py(), []
            for name in missing.as_py():
                rule, pattern = compiled[name]
                for m in pattern.finditer(text):
                    if m.end(rule.group) - m.start(rule.group) >= rule.least:
                        found.append({"rule": name, "kind": rule.kind, "begin": m.start(), "end": m.end()})
            results.append(found)
        yield pa.RecordBatch.from_arrays(
            [batch.column("content"), batch.column("missing"), pa.array(results, pa.list_(finding))],
            ["content", "scanned", "findings"],
        )


def _findings(texts: DataFrame, ledger_path: str, rules: tuple[Rule, ...]) -> DataFrame:
    """Scan contents the ledger has not seen; give the findings of every content that has any.

    ``texts`` has the columns ``path``, ``text`` and ``content``.
    """
    spark = texts.sparkSession
    names = [_name(r) for r in rules]
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger_path)
    known = (
        spark.read.schema(LEDGER)
        .parquet(ledger_path)
        .groupBy("content")
        .agg(F.array_distinct(F.flatten(F.collect_set("scanned"))).alias("scanned"))
    )
    # One row carries each content to its scan; only that row's text is moved.
    unseen = (
        texts.groupBy("content")
        .agg(F.min("path").alias("carrier"))
        .join(known, "content", "left")
        .withColumn(
            "missing",
            F.array_except(F.array(*map(F.lit, names)), F.coalesce("scanned", F.array().cast("array<string>"))),
        )
        .where(F.size("missing") > 0)
        .select(F.col("content").alias("wanted"), "carrier", "missing")
    )
    (
        texts.join(unseen, (F.col("content") == F.col("wanted")) & F.col("path").eqNullSafe(F.col("carrier")))
        .select("content", "text", "missing")
        .mapInArrow(lambda batches: _scan(batches, rules), LEDGER)
        .write.mode("append")
        .parquet(ledger_path)
    )
    place = F.create_map(*[F.lit(x) for n, r in enumerate(rules) for x in (r.kind, n)])
    found = F.struct("f.begin", place[F.col("f.kind")].alias("place"), "f.end", "f.kind")
    return (
        spark.read.schema(LEDGER)
        .parquet(ledger_path)
        .select("content", F.explode("findings").alias("f"))
        .where(F.col("f.rule").isin(names))
        .groupBy("content")
        .agg(F.sort_array(F.collect_set(found)).alias("found"))
        .select(
            F.col("content").alias("scanned_content"),
            F.transform("found", lambda f: F.struct(f["kind"].alias("kind"), f["begin"].alias("begin"), f["end"].alias("end"))).alias("findings"),
        )
    )


def _texts(versions: DataFrame, path_column: str, text_column: str) -> DataFrame:
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    return versions.select(F.col(path_column).alias("path"), text.alias("text"), F.sha2(text, 256).alias("content"))


def scan_versions(
    versions: DataFrame,
    ledger_path: str,
    path_column: str = "doc_id",
    text_column: str = "text",
    rules: tuple[Rule, ...] = RULES,
) -> DataFrame:
    """Scan what the ledger has not seen, then give every version its findings.

    Returns one row per input row: ``<path_column>``, ``content`` (the text's
    SHA-256) and ``findings``, an array of (kind, begin, end) in characters,
    end exclusive, by begin and then in the order of ``rules``. Within a kind,
    findings are leftmost and don't overlap. A null text counts as empty and
    has no findings; repeated rows give repeated rows; other columns are
    ignored. New results are appended to the ledger at ``ledger_path``, which
    is created if it doesn't exist.
    """
    texts = _texts(versions, path_column, text_column)
    found = _findings(texts, ledger_path, rules)
    none = F.array().cast("array<struct<kind:string,begin:int,end:int>>")
    return (
        texts.select("path", "content")
        .join(found, F.col("content") == F.col("scanned_content"), "left")
        .select(F.col("path").alias(path_column), "content", F.coalesce("findings", none).alias("findings"))
    )


def redact(
    versions: DataFrame,
    ledger_path: str,
    path_column: str = "doc_id",
    text_column: str = "text",
    rules: tuple[Rule, ...] = RULES,
    mark: str = "[secret]",
) -> DataFrame:
    """The same rows and columns with every secret in the text replaced by a mark.

    Overlapping secrets get one mark. Other columns, null texts included, stay
    as they are.
    """
    found = _findings(_texts(versions, path_column, text_column), ledger_path, rules)
    rows = versions.select("*", F.sha2(F.coalesce(F.col(text_column).cast("string"), F.lit("")), 256).alias("_content"))
    joined = rows.join(found.select(F.col("scanned_content").alias("_content"), F.col("findings").alias("_findings")), "_content", "left")
    return joined.select(*versions.columns, "_findings").mapInArrow(
        lambda batches: _redacted(batches, text_column, mark), versions.schema
    )


def _redacted(batches: Iterable[pa.RecordBatch], text_column: str, mark: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        findings, columns = batch.column(batch.num_columns - 1), batch.columns[:-1]
        names = batch.schema.names[:-1]
        at = names.index(text_column)
        hit = pc.greater(pc.fill_null(pc.list_value_length(findings), 0), 0)
        clean = [_marked(x.as_py(), f.as_py(), mark) for x, f in zip(columns[at].filter(hit), findings.filter(hit))]
        columns[at] = pc.replace_with_mask(columns[at], hit, pa.array(clean, columns[at].type))
        yield pa.RecordBatch.from_arrays(columns, names)


def _marked(text: str, findings: list[dict], mark: str) -> str:
    parts, at = [], 0
    for f in findings:
        if f["begin"] >= at:
            parts += text[at : f["begin"]], mark
        at = max(at, f["end"])
    return "".join([*parts, text[at:]])


def _listed(findings: F.Column) -> F.Column:
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["begin"], f["end"])), ",")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, and where they are."""
    found = scan_versions(
        spark.read.parquet(f"{base_dir}/documents.parquet"), f"{new_work_dir(spark, 'secrets')}/ledger"
    )
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("findings", lambda f: f["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("findings")).alias("spans"),
    )
