"""Record jobs with their parameters: the named view, the statement, another sample record."""

from __future__ import annotations

from callstream.plans import records


def test_sql_over_a_named_view(spark, sf0001):
    out = records.sql_over_feed_view(
        spark, sf0001, view="Calls", statement="SELECT CompanyID, count(*) AS n FROM Calls GROUP BY CompanyID"
    )
    total = sum(r.n for r in out.collect())
    assert out.columns == ["CompanyID", "n"] and total == records.count_records(spark, sf0001).first().records


def test_decode_with_another_sample(spark, sf0001):
    sample = '{"Enter":1,"Meta":{"agent":"1"},"PhoneNbr":"1"}'
    decoded = records.decode_by_sample(spark, sf0001, sample=sample)
    assert decoded.columns == ["record_id", "arrived_at", "Enter", "Meta", "PhoneNbr"]
    metas = [r.Meta for r in decoded.where("Meta IS NOT NULL").limit(5).collect()]
    assert metas and all(m.startswith("{") for m in metas)


def test_aggregate_columns_with_another_function(spark, sf0001):
    out = records.aggregate_columns(spark, sf0001, function="min", columns=["operators"])
    assert out.columns == ["company_id", "min_operators"]
    assert out.count() == records.aggregate_columns(spark, sf0001).count()
