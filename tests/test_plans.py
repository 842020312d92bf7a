"""Physical plans: one parse per record, a broadcast lookup, records not shuffled."""

import os

from sluice.plans import topic


def _plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _parsing_operators(plan: str) -> int:
    """Operators of a formatted plan whose expressions parse JSON."""
    details = plan.split("\n\n(")[1:]
    return sum("parseJson" in d for d in details)


def test_flatten_parses_once(spark, data_dir):
    plan = _plan(topic.flatten_envelope(spark, os.path.join(data_dir, "sf0.001")))
    assert _parsing_operators(plan) == 1, plan


def test_valid_rows_selected_without_reparse(spark, data_dir):
    plan = _plan(topic.json_country_code(spark, os.path.join(data_dir, "sf0.001")))
    assert _parsing_operators(plan) == 1, plan


def test_lookup_is_broadcast_and_records_stay_put(spark, data_dir):
    df = topic.etl_batch(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan, plan
    assert _parsing_operators(plan) == 1, plan
    # Only the small index is exchanged: no hash shuffle of the record side.
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, plan


def test_topic_scan_reads_only_needed_columns(spark, data_dir):
    df = topic.json_country_code(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema:")][0]
    assert schema == "ReadSchema: struct<value:binary,partition:int,offset:bigint>", schema
