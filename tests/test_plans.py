"""Plan checks: what the physical plans of the large-table jobs must not contain."""

import pytest

from formledger.plans import qc, returns


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def many_part_records(spark, sf001, tmp_path_factory):
    """keyed_records stored as several files, as a large table is."""
    import os
    root = str(tmp_path_factory.mktemp("records"))
    for name in os.listdir(sf001):
        if name != "keyed_records.parquet":
            os.symlink(os.path.join(sf001, name), os.path.join(root, name))
    spark.read.parquet(os.path.join(sf001, "keyed_records.parquet")).repartition(12).write.parquet(
        os.path.join(root, "keyed_records.parquet"))
    return root


def _indent(line: str) -> int:
    for i, ch in enumerate(line):
        if ch.isalnum() or ch == "*":
            return i
    return len(line)


def _ancestors(plan: str, needle: str) -> list[str]:
    """Plan nodes on the path from the root to the first line containing ``needle``."""
    lines = plan.split("\n")
    i = next(k for k, line in enumerate(lines) if needle in line)
    path, depth = [], _indent(lines[i])
    for line in reversed(lines[:i]):
        if _indent(line) < depth:
            path.append(line.strip())
            depth = _indent(line)
    return path


@pytest.fixture
def large_splits(spark):
    """Split scans the way a large table splits: many partitions, none spread further."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes",
                                          "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def test_qc_flags_run_without_python_or_record_shuffle(spark, many_part_records, large_splits, monkeypatch):
    written, qc_records = [], qc.qc_records   # run_qc returns rows it wrote; their plan is that of the records it writes
    monkeypatch.setattr(qc, "qc_records", lambda *args: written.append(qc_records(*args)) or written[-1])
    qc.run_qc(spark, many_part_records)
    plan = _plan(written[0])
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    above_records = _ancestors(plan, "keyed_records")
    assert above_records, plan
    assert not [n for n in above_records if "Exchange" in n and "BroadcastExchange" not in n], plan


def test_qc_counts_pre_aggregate_before_shuffle(spark, many_part_records):
    plan = _plan(qc.qc_counts(spark, many_part_records))
    assert "partial_count" in plan


def test_returns_join_records_to_ledger_only_after_aggregation(spark, many_part_records):
    r = returns._load(spark, many_part_records)
    plan = _plan(returns.apply_return_counts_from(r))
    assert "keyed_records" not in plan   # the pairs were checkpointed; records are not rescanned
