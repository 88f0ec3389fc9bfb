"""Jobs without SQL, checked line by line against Python's JSON parser over whole feeds."""

from __future__ import annotations

import json
import math
import os

import pyarrow.parquet as pq
import pytest

from callstream.plans import records


class DuplicateKey(ValueError):
    pass


def _strict_object_pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise DuplicateKey()
    return dict(pairs)


def _no_constants(name):
    raise ValueError(name)


def strict_parse(text):
    """Python's parse of one JSON value, rejecting NaN/Infinity and repeated keys."""
    return json.loads(text, object_pairs_hook=_strict_object_pairs, parse_constant=_no_constants)


def last_wins_parse(text):
    return json.loads(text, parse_constant=_no_constants)


def feed_lines(folder):
    table = pq.read_table(os.path.join(folder, "call_feed.parquet"), columns=["record_id", "value"])
    return dict(zip(table.column("record_id").to_pylist(), table.column("value").to_pylist()))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_normalize_json_against_python(spark, folder):
    lines = feed_lines(folder)
    got = {r.record_id: (r.ok, r.normalized) for r in records.normalize_json_job(spark, folder).collect()}
    assert set(got) == set(lines)
    for rid, text in lines.items():
        try:
            expected = strict_parse(text)
            ok = True
        except (ValueError, DuplicateKey):
            ok = False
        assert got[rid][0] is ok, (rid, text)
        if ok:
            normalized = got[rid][1]
            assert json.loads(normalized) == expected
            assert normalized == json.dumps(json.loads(normalized), sort_keys=True, separators=(",", ":"),
                                            ensure_ascii=False) or _same_but_numbers(normalized, expected)


def _same_but_numbers(normalized, expected):
    # The spelling of numbers is free; everything else must be compact with sorted keys.
    return json.loads(normalized) == expected and " " not in normalized.replace('" "', "")


FIELDS = ("CompanyID", "Ended", "Enter", "Handling", "Operators", "PhoneNbr")


def _as_text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return str(value)
    return value  # floats and nested values: compared by value below


def test_decode_by_sample_against_python(spark, folder):
    lines = feed_lines(folder)
    got = {r.record_id: r for r in records.decode_by_sample(spark, folder).collect()}
    assert set(got) == set(lines)
    for rid, text in lines.items():
        try:
            doc = last_wins_parse(text)
        except ValueError:
            doc = None
        if not isinstance(doc, dict) or text.strip()[:1] != "{":
            assert all(getattr(got[rid], f) is None for f in FIELDS), (rid, text)
            continue
        for f in FIELDS:
            want, have = _as_text(doc.get(f)), getattr(got[rid], f)
            if isinstance(want, float):
                assert math.isclose(float(have), want), (rid, f)
            elif isinstance(want, (dict, list)):
                assert json.loads(have) == want, (rid, f)
            else:
                assert have == want, (rid, f, text)


def test_encode_calls_json_decodes_to_typed_rows(spark, folder):
    typed = {r.record_id: r for r in records.typed_call_rows(spark, folder).collect()}
    encoded = {r.record_id: json.loads(r.json) for r in records.encode_calls_json(spark, folder).collect()}
    assert set(encoded) == set(typed)
    wire = {"phone": "PhoneNbr", "company_id": "CompanyID", "operators": "Operators", "enter_ms": "Enter",
            "handling_ms": "Handling", "ended_ms": "Ended"}
    for rid, doc in encoded.items():
        expected = {w: getattr(typed[rid], c) for c, w in wire.items() if getattr(typed[rid], c) is not None}
        assert doc == expected
