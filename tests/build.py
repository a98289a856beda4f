"""Helpers for building test data, inspecting results and injecting failures."""

from contextlib import contextmanager
from datetime import datetime

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.sources.tables import SCHEMAS


class Stop(Exception):
    """Simulates a job being killed."""


def parse_ts(text):
    return datetime.fromisoformat(text)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples. ``schema`` is an input table name or a DDL string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark, schema, rows):
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def collect_sorted(df, *columns):
    """Collect the rows as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_physical_plan(df):
    """Return the physical plan as text. The plan is final once ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def changed_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def inject_failure(monkeypatch, target, name, call=1):
    """Patch ``target.name`` to raise :class:`Stop` instead of running on call number ``call``."""
    original, calls = getattr(target, name), []

    def fail_on_nth_call(*args, **kwargs):
        calls.append(name)
        if len(calls) == call:
            raise Stop(name)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, fail_on_nth_call)
