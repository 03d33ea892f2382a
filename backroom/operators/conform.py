"""Shaping rows to a table spec: column defaults, column order and types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backroom.schemas import TableSpec
from backroom.sources.tables import SchemaMismatch


def apply_defaults(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Fill columns the rows omit with the table's declared defaults.

    Only absent columns are filled: an explicit NULL stays NULL, as a column
    default applies to an omitted column, not to a NULL written on purpose.
    """
    present = set(rows.columns)
    missing = {c: F.lit(v).cast(dict(spec.columns)[c]) for c, v in spec.defaults.items() if c not in present}
    return rows.withColumns(missing) if missing else rows


def conform(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows in the table's column order and types; absent columns are NULL.

    Types must already match (a mismatch raises), so no value is silently cast.
    """
    rows = apply_defaults(rows, spec)
    typed = dict(spec.columns)
    wrong = [f"{f.name}: {f.dataType.simpleString()} where {typed[f.name].simpleString()} is declared"
             for f in rows.schema.fields if f.name in typed and type(f.dataType) is not type(typed[f.name])]
    if wrong:
        raise SchemaMismatch(f"{spec.name}: " + "; ".join(wrong))
    return rows.select(*[F.col(n) if n in rows.columns else F.lit(None).cast(t).alias(n) for n, t in spec.columns])
