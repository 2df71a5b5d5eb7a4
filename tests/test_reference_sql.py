"""Every report that has reference SQL returns exactly what the SQL returns in DuckDB."""

import math
import os

import duckdb
import pytest

from basketry.plans import reports, streams
from basketry.plans.sql import available, reference_sql

TABLES = ["invoice_lines", "gazetteer", "product_categories", "segment_personas", "report_windows"]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.10g}")
    return v.isoformat() if hasattr(v, "isoformat") else v


def rows(it):
    return sorted((tuple(norm(x) for x in r) for r in it), key=repr)


def folders(root):
    """The smallest scale, plus the copy with nulls and repeated rows when present."""
    out = [os.path.join(root, "sf0.001")]
    for odd in (os.path.join(root, "odd"), os.path.join(os.path.dirname(root.rstrip("/")), "odd")):
        if os.path.isdir(odd):
            out.append(odd)
            break
    return out


def report(name):
    return getattr(reports, name, None) or getattr(streams, name)


@pytest.mark.parametrize("name", available())
def test_report_matches_reference_sql(spark, data_root, name):
    for folder in folders(data_root):
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
        rel = con.sql(reference_sql(name))
        want, want_cols = rows(rel.fetchall()), rel.columns
        df = report(name)(spark, folder)
        assert df.columns == want_cols, (folder, name)
        assert rows(df.collect()) == want, (folder, name)
