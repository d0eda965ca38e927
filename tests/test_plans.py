"""Physical plans: one scan per audited table, pruned columns, pushed filters, no Python."""

from gantry.plans import quality, relational, text


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_audit_scans_each_table_once_without_python(spark, data_dir):
    plan = _plan(quality.quality_audit(spark, data_dir))
    assert plan.count("crossing_records.parquet") == 1
    assert plan.count("residents.parquet") == 1
    assert plan.count("lodging_stays.parquet") == 1
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_filter_and_columns_reach_the_scan(spark, data_dir):
    plan = _plan(relational.stays_per_id_type(spark, data_dir))
    assert "PushedFilters: [IsNotNull(check_in), GreaterThanOrEqual(check_in" in plan
    assert "ReadSchema: struct<id_type:decimal(2,0),check_in:timestamp>" in plan


def test_word_count_aggregates_before_the_shuffle(spark, data_dir):
    plan = _plan(text.word_count(spark, data_dir))
    assert plan.count("HashAggregate") >= 2
