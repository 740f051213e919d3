"""Moving a catalog into new tables that keep every rule.

An exported catalog may break its own rules. A CD moves with all its discs and
tracks if none of these rows breaks a rule, and stays behind whole otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jewelcase.catalog import Catalog
from jewelcase.functions.keys import asin_key
from jewelcase.operators.checks import AUDIT_RULES, flag_rows

#: A disc without a CD has no CD that it could keep back.
_RULES = {t: [r for r, table in AUDIT_RULES if table == t and r != "disc_orphan"] for t in ("cd", "disc", "track")}


def judge_cds(catalog: Catalog) -> DataFrame:
    """Every CD row with ``accepted``, the ``broken`` rules, and its numbers of ``discs`` and ``tracks``.

    Disc and track rows are summed up per CD before the join, on every partition
    first, so a CD with very many rows costs no more than any other.
    """
    flagged = flag_rows(catalog)
    judged = flagged["cd"].select(
        F.col("*"), asin_key("asin").alias("_key"), F.array(*[F.when(F.col(r), F.lit(r)) for r in _RULES["cd"]]).alias("_cd")
    ).drop(*_RULES["cd"])
    for table in ("disc", "track"):
        any_broken = [F.when(F.bool_or(r), F.lit(r)) for r in _RULES[table]]
        per_cd = (
            flagged[table]
            .groupBy(asin_key("cd_asin").alias("_key"))
            .agg(F.count(F.lit(1)).alias(f"{table}s"), F.array(*any_broken).alias(f"_{table}"))
        )
        judged = judged.join(per_cd, "_key", "left")
    broken = F.concat(*[F.coalesce(f"_{t}", F.array().cast("array<string>")) for t in _RULES])
    accepted = F.size("broken") == 0
    imported = lambda c: F.when(accepted, F.coalesce(c, F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias(c)
    return judged.withColumn("broken", F.array_sort(F.array_distinct(F.array_compact(broken)))).select(
        *catalog.cd.columns, accepted.alias("accepted"), "broken", imported("discs"), imported("tracks")
    )


def mark_imported(rows: DataFrame, judged: DataFrame) -> DataFrame:
    """Disc or track rows with ``accepted``: whether their CD was."""
    moved = judged.where("accepted").select(asin_key("asin").alias("_key")).distinct().withColumn("_moved", F.lit(True))
    return (
        rows.withColumn("_key", asin_key("cd_asin"))
        .join(moved, "_key", "left")
        .select(*rows.columns, F.col("_moved").isNotNull().alias("accepted"))
    )
