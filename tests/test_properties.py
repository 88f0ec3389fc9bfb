"""Property checks over generated inputs: encoding then decoding returns the input."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from callstream.operators.calls import call_json, decode_calls

LONGS = st.one_of(st.none(), st.integers(min_value=-(2**63), max_value=2**63 - 1))
PHONES = st.one_of(st.none(), st.text(max_size=12))
CALLS = st.lists(st.tuples(PHONES, LONGS, LONGS, LONGS, LONGS, LONGS), min_size=1, max_size=25)
SCHEMA = "phone string, company_id long, operators long, enter_ms long, handling_ms long, ended_ms long"


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(CALLS)
def test_encode_then_decode_returns_the_call(spark, calls):
    df = spark.createDataFrame([(i, *c) for i, c in enumerate(calls)], f"record_id long, {SCHEMA}")
    encoded = df.select("record_id", call_json().alias("value"))
    decoded = decode_calls(encoded, keep=("record_id",)).orderBy("record_id").collect()
    assert [tuple(r)[1:7] for r in decoded] == [tuple(c) for c in calls]
    assert all(r.json_ok for r in decoded)
