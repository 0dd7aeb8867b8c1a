"""Labelled document lines: ``doc_id label f1 f2 ...``.

Trailing white space (spaces, tabs, carriage returns) is removed and the line
split at runs of white space, so empty fields never occur. Lines with fewer
than two fields are quarantined. Only the labels ``spam`` (y = 1) and ``ham``
(y = 0), exactly, train a model; other labels are kept but marked unusable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TRAILING_SPACE = r"\s+$"
_FIELDS = r"\S+"


def _fields(line: str = "line"):
    trimmed = F.regexp_replace(F.col(line), _TRAILING_SPACE, "")
    return F.regexp_extract_all(trimmed, F.lit(_FIELDS), 0)


def split_instances(raw: DataFrame) -> DataFrame:
    extra = [c for c in raw.columns if c not in ("line",)]
    return raw.select(*extra, "line", _fields().alias("fields"))


def parse_instances(raw: DataFrame) -> DataFrame:
    """Rows with two or more fields: the raw columns but ``line``, then doc_id,
    label (case kept), features (in order, repeats kept), usable and y."""
    extra = [c for c in raw.columns if c not in ("line",)]
    parts = split_instances(raw).filter(F.size("fields") >= 2)
    label = F.col("fields")[1]
    return parts.select(
        *extra,
        F.col("fields")[0].alias("doc_id"),
        label.alias("label"),
        F.slice(F.col("fields"), 3, F.size(F.col("fields"))).alias("features"),
        label.isin("spam", "ham").alias("usable"),
        F.when(label == "spam", F.lit(1)).when(label == "ham", F.lit(0)).alias("y"),
    )


def quarantined_instances(raw: DataFrame) -> DataFrame:
    """Lines with fewer than two fields: line_id, line, reason."""
    return (
        split_instances(raw)
        .filter(F.size("fields") < 2)
        .select(
            "line_id",
            "line",
            F.when(F.size("fields") == 0, F.lit("blank line"))
            .otherwise(F.lit("no label"))
            .alias("reason"),
        )
    )
