"""Keys and value types of a feed that the sample record does not foresee."""

from __future__ import annotations

import datetime

from callstream.plans.records import feed_key_drift
from tests.helpers import at, feed, write_tables


def test_types_cases_escapes_and_repeated_keys(spark, scratch):
    """Every JSON type, numbers in each notation, a key written with escapes, and lines that are no object."""
    values = [
        '{"Enter":5,"enter":"5","ENTER ":null,"a":1.0,"b":1e2,"c":12345678901234567890,"d":123456789012345678901234567890123456789012}',
        '{"Enter":"x","\\u0045nter":7,"a":-0,"t":true,"o":{"k":1,"k":"["},"s":"{","l":[1]}',
        '{"Enter":1}{"Enter":2}', "PING", "", "[1]", '{"a":1', "{}", '{"s":"null","companyid":0,"phonenbr":0}',
    ]
    write_tables(spark, scratch, call_feed=feed(spark, values))
    found = {(r.key, r.type): (r.in_sample, r.meant, r.lines, r.first_arrived_at, r.last_arrived_at) for r in feed_key_drift(spark, scratch).collect()}

    def row(*seconds, sample=False, meant=None):
        first, last = (at(s) if isinstance(s, int) else s for s in (seconds[0], seconds[-1]))
        assert isinstance(first, datetime.datetime)
        return (sample, meant, len(seconds), first, last)

    assert found == {
        ("Enter", "integer"): row(0, 1, sample=True), ("enter", "string"): row(0, meant="Enter"), ("ENTER ", "null"): row(0),
        ("a", "number"): row(0), ("a", "integer"): row(1), ("b", "number"): row(0), ("c", "integer"): row(0), ("d", "integer"): row(0),
        ("t", "boolean"): row(1), ("o", "object"): row(1), ("l", "array"): row(1), ("s", "string"): row(1, 8),
        ("companyid", "integer"): row(8, meant="CompanyID"), ("phonenbr", "integer"): row(8, meant="PhoneNbr"),
    }
