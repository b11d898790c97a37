"""Change lines land typed or with a reason, and a day that lands again replaces only itself."""

from __future__ import annotations

import tempfile

from quaystone.plans.logistics.landing import land_change_lines

IMAGE = "struct<id: bigint, phone: string>"

# Made-up lines, most of them deliberately broken.
LINES = {
    '{"op":"c","after":{"id":1,"phone":"1","more":2},"ts":5}': None,
    '{"op":"d","before":{"id":1,"phone":null},"after":null,"ts":6}': None,
    '{"op":"c","after":{"id":1': "not JSON",
    " ": "empty line",
    None: "empty line",
    '{"op":"c","after":{"id":"one"},"ts":5}': "field of another type",
    "[1, 2]": "field of another type",
    '{"op":"x","after":{"id":1},"ts":5}': "unknown operation",
    '{"op":"u","after":{"id":1}}': "no time",
    '{"op":"u","before":{"id":1},"ts":5}': "no row image",
}


def test_every_line_lands_typed_or_with_its_reason(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = spark.createDataFrame([(line, "2025-01-01") for line in LINES], "line string, dt string")
    stored = land_change_lines(lines, IMAGE, out).collect()
    assert {r.broken_line: r.reason for r in stored if r.reason} == {k: v for k, v in LINES.items() if v}
    good = sorted((r.op, r.after and r.after.id, r.before and r.before.id, r.ts) for r in stored if not r.reason)
    assert good == [("c", 1, None, 5), ("d", None, 1, 6)] and len(stored) == len(LINES)

    other = spark.createDataFrame([(line, "2025-01-02") for line in list(LINES)[:3]], "line string, dt string")
    assert land_change_lines(other, IMAGE, out).count() == len(LINES) + 3
    again = land_change_lines(lines.where("line like '%more%'"), IMAGE, out)
    assert sorted((r.dt, r.reason) for r in again.collect() if r.dt == "2025-01-01") == [("2025-01-01", None)]
    assert again.where("dt = '2025-01-02'").count() == 3
