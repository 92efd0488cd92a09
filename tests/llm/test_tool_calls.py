"""Tool calls: links, order, validation and canonical JSON.  All conversations are made up."""

from __future__ import annotations

import json

from warehouse_kit.llm import tool_calls

CALLS = "conv_id long, call_id string, name string, arguments string, after array<string>"
SCHEMA = '{"type":"object","required":["q"],"properties":{"q":{"type":"string"},"n":{"type":["integer","null"],"minimum":1}},"additionalProperties":false}'


def run(spark, calls, results):
    schemas = spark.createDataFrame([("find", SCHEMA)], "name string, schema string")
    out = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, "conv_id long, call_id string, content string"), schemas
    )
    return {(r.conv_id, r.call_id): r for r in out.collect()}


def test_links_orders_and_validates(spark):
    good = '{"n": 2.0, "q": "é"}'
    rows = run(spark, [
        (1, "c", "find", good, ["b", "a", "gone"]), (1, "b", "find", good, ["a"]), (1, "a", "find", good, []), (1, "a", "find", good, []),
        (2, "a", "find", '{"n": 0, "x": 1}', None), (2, "b", "other", "{}", []), (2, "c", "find", "{", []), (2, None, "find", good, []),
        (3, "x", "find", good, ["y"]), (3, "y", "find", good, ["x"]), (3, "z", "find", None, ["x"]),
    ], [(1, "a", "one"), (1, "c", "two"), (1, "c", "three"), (2, "q", "lost"), (None, "a", "x")])
    assert [rows[1, c].layer for c in "abc"] == [0, 1, 2]
    assert [rows[1, c].status for c in "abc"] == ["ok", "unanswered", "ok"]
    assert rows[1, "c"].json == '{"arguments":{"n":2,"q":"é"},"id":"c","name":"find","result":"three"}'
    assert rows[2, "a"].errors == ["$.q: missing", "$.x: unknown", "$.n: out of range"]
    assert [rows[2, c].status for c in "abcq"] == ["invalid", "invalid", "invalid", "orphan"]
    assert {rows[3, c].status for c in "xyz"} == {"circular"}
    assert len(rows) == 10


def test_canonical_json_is_stable():
    text = '{"b":[1.0,1.5,true,null,{"z":1,"a":"\\u00e9"}],"a":1e3}'
    once = tool_calls.canonical_json(json.loads(text))
    assert once == '{"a":1000,"b":[1,1.5,true,null,{"a":"é","z":1}]}'
    assert tool_calls.canonical_json(json.loads(once)) == once


def test_odd_arguments_and_broken_schemas_are_invalid():
    check = lambda arguments, schema="{}": tool_calls.check_call("a", "find", arguments, schema, None)
    assert check('{"q":"\\ud800"}') == (["$: not valid Unicode"], None)
    assert check('{"\\udfff":1}', SCHEMA)[0] == ["$: not valid Unicode"]
    for schema in ("{", "[]", "7", '{"properties":3}', '{"minimum":"x"}'):
        assert check("1" if "minimum" in schema else "{}", schema)[0] == ["the tool's schema is not valid"]
    assert check("9" * 400, '{"type":"integer"}')[0] == []
    assert check(json.dumps({"q": "é" * 1_000_000}), SCHEMA)[0] == []


def test_empty_tables(spark):
    assert run(spark, [], []) == {}
