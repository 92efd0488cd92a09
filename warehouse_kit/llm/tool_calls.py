"""Tool calls of chat conversations: linked to their results, checked, ordered and serialised.

Calls and results arrive as two tables.  They are joined by identifier, the arguments are validated
against the tool's schema, and calls that build on others come after them.  Every call becomes one
line of canonical JSON, so equal calls are equal strings.
"""

from __future__ import annotations

import json
import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warehouse_kit.llm.storage import stored
from warehouse_kit.session import ship_package

_TYPES = {
    "object": dict, "array": list, "string": str, "boolean": bool, "null": type(None), "number": (int, float), "integer": int,
}


def schema_errors(value, schema: dict, path: str = "$") -> list[str]:
    """What in ``value`` breaks a JSON schema.

    Knows ``type``, ``enum``, ``properties``, ``required``, ``additionalProperties: false``, ``items``,
    ``minimum`` and ``maximum``.
    """
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    number = isinstance(value, (int, float)) and not isinstance(value, bool)
    whole = number and (isinstance(value, int) or value.is_integer())
    fits = lambda kind: {"number": number, "integer": whole}.get(kind, isinstance(value, _TYPES.get(kind, object)))
    if kinds and not any(fits(kind) for kind in kinds):
        return [f"{path}: not of type {' or '.join(kinds)}"]
    errors = []
    if "enum" in schema and value not in schema["enum"]:
        errors.append(f"{path}: not one of the allowed values")
    if number and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        errors.append(f"{path}: out of range")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{path}.{name}: missing" for name in schema.get("required", []) if name not in value]
        if schema.get("additionalProperties") is False:
            errors += [f"{path}.{name}: unknown" for name in sorted(value) if name not in known]
        for name in sorted(known.keys() & value.keys()):
            errors += schema_errors(value[name], known[name], f"{path}.{name}")
    if isinstance(value, list) and "items" in schema:
        for k, item in enumerate(value):
            errors += schema_errors(item, schema["items"], f"{path}[{k}]")
    return errors


def _plain(value):
    """Numbers with one form each: whole ones without a fraction."""
    if isinstance(value, float):
        if not math.isfinite(value):
            raise ValueError("not a JSON number")
        return int(value) if value.is_integer() and abs(value) < 2**53 else value
    if isinstance(value, dict):
        return {k: _plain(v) for k, v in value.items()}
    return [_plain(v) for v in value] if isinstance(value, list) else value


def canonical_json(value) -> str:
    """JSON with sorted names, no white space and one form for each number."""
    return json.dumps(_plain(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def check_call(call_id, name, arguments, schema, result) -> tuple[list[str], str | None]:
    """Errors of one call, and its canonical JSON (null if its arguments are no JSON)."""
    try:
        value = _plain(json.loads(arguments or ""))
    except (ValueError, RecursionError):
        return ["$: not valid JSON"], None
    line = canonical_json({"arguments": value, "id": call_id, "name": name, "result": result})
    try:
        line.encode("utf-8")
    except UnicodeEncodeError:
        # JSON may escape half of a surrogate pair, which is no character that can be written.
        return ["$: not valid Unicode"], None
    if schema is None:
        return ["unknown tool"], line
    try:
        return schema_errors(value, json.loads(schema)), line
    except (ValueError, TypeError, AttributeError, RecursionError):
        return ["the tool's schema is not valid"], line


def call_layers(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, layer``: 0 for calls that build on no other, else one more than the last of those.

    ``calls`` has ``conv_id, call_id, after`` (identifiers it builds on; unknown ones do not count).  Each
    round settles a layer of all conversations at once.  Calls that wait for each other in a circle,
    and calls after them, are left out.
    """
    key = ["conv_id", "call_id"]
    waits = calls.select(*key, F.explode("after").alias("needs")).distinct()
    known = calls.select("conv_id", F.col("call_id").alias("needs")).distinct()
    waits = stored(waits.join(known, ["conv_id", "needs"], "left_semi"), "call-waits")
    open_calls, layers = stored(calls.select(*key).distinct(), "calls-open"), None
    layer = 0
    while True:
        ready = stored(open_calls.join(waits, key, "left_anti").withColumn("layer", F.lit(layer)), "calls-ready")
        layers = ready if layers is None else layers.union(ready)
        if ready.isEmpty():
            return layers
        done = ready.select("conv_id", F.col("call_id").alias("needs"))
        waits = stored(waits.join(done, ["conv_id", "needs"], "left_anti"), "call-waits")
        open_calls = stored(open_calls.join(ready, key, "left_anti"), "calls-open")
        layer += 1


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call: ``conv_id, layer, call_id, name, status, errors, json``.

    ``calls``: ``conv_id, call_id, name, arguments, after``; ``results``: ``conv_id, call_id, content``;
    ``schemas``: ``name, schema`` with one row per tool.  Of repeated calls and results the smallest
    counts.  ``status`` is ``ok``, ``invalid`` (see ``errors``), ``unanswered`` or ``circular``; results without
    a call come as ``orphan``.  Arguments that cannot be written as UTF-8, and tools whose schema is no JSON object,
    make a call invalid.  Rows without an identifier are left out; texts may have any length.  ``layer`` orders a conversation's calls.
    """
    ship_package(calls.sparkSession)
    key = ["conv_id", "call_id"]
    fields = F.struct("name", "arguments", "after")
    calls = stored(calls.dropna(subset=key).groupBy(*key).agg(F.min(fields).alias("call")).select(*key, "call.*"), "calls")
    answers = results.dropna(subset=key).groupBy(*key).agg(
        F.min("content").alias("result"), F.lit(True).alias("answered")
    )
    joined = calls.drop("after").withColumn("called", F.lit(True)).join(answers, key, "full")
    joined = joined.join(schemas.dropDuplicates(["name"]), "name", "left").join(call_layers(calls), key, "left")

    def check(batches):
        names = ["conv_id", "layer", "call_id", "name", "status", "errors", "json"]
        for batch in batches:
            status, errors, lines = [], [], []
            for row in batch.to_pylist():
                if not row["called"]:
                    found, line, state = [], None, "orphan"
                else:
                    found, line = check_call(row["call_id"], row["name"], row["arguments"], row["schema"], row["result"])
                    state = "invalid" if found else "ok" if row["answered"] else "unanswered"
                    state = "circular" if row["layer"] is None else state
                status.append(state)
                errors.append(found)
                lines.append(line)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names[:4]), pa.array(status, pa.string()), pa.array(errors, pa.list_(pa.string())), pa.array(lines, pa.string())],
                names,
            )

    return joined.mapInArrow(
        check, "conv_id long, layer int, call_id string, name string, status string, errors array<string>, json string"
    )
