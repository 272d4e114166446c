"""Physical plans: no Python on data paths, pruned scans, no single-partition step over a fact."""

import contextlib
import io
import re

import pytest

from tidewater.jobs import _Silver
from tidewater.plans import reports, silver


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def built(spark, small):
    return _Silver(spark, small)


def test_facts_run_without_python_and_read_only_needed_columns(built):
    text = plan_text(built.fact_sales)
    assert "Python" not in text and "ArrowEval" not in text
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    raw_scans = [s for s in schemas if "order_date" in s]
    assert raw_scans and all("product_image" not in s and "customer_password" not in s for s in raw_scans)


def single_partition_inputs(text: str) -> list[str]:
    """Input column lists of every exchange that moves all rows to one partition."""
    blocks = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[([^\]]*)\]\nArguments: SinglePartition", text)
    return blocks


def test_single_partition_steps_only_carry_bucket_totals(built):
    for df in (built.fact_sales, built.fact_access_log):
        inputs = single_partition_inputs(plan_text(df))
        assert inputs, "the bucket offsets are expected in the plan"
        for cols in inputs:
            names = [c.split("#")[0].strip() for c in cols.split(",")]
            assert sorted(names) == ["_tw_bucket", "_tw_len"]


def node_blocks(text: str) -> dict[int, str]:
    """The formatted plan's node descriptions by operator id."""
    parts = re.split(r"\n(?=\(\d+\) )", text)
    blocks = {}
    for part in parts:
        m = re.match(r"\((\d+)\) ", part)
        if m:
            blocks[int(m.group(1))] = part
    return blocks


@pytest.mark.parametrize("name", sorted(reports.REPORTS))
def test_reports_gather_only_partial_aggregates(built, name):
    """A report may gather rows in one task only as one partial aggregate row per partition."""
    text = plan_text(reports.REPORTS[name](built.gold()))
    assert "Python" not in text
    blocks = node_blocks(text)
    for node_id, block in blocks.items():
        if "Arguments: SinglePartition" in block:
            child = blocks.get(node_id - 1, "")
            assert child.startswith(f"({node_id - 1}) HashAggregate") and "partial_" in child, block


def test_dimensions_hash_the_lines_before_sorting(spark, small):
    """What a sort takes in has passed two hash aggregates, so it has one row per distinct value."""
    s = _Silver(spark, small)
    for df in (s.dim_customer, s.dim_department, silver.catalog_products(s.orders), silver.log_only_products(s.logs, s.orders)):
        blocks = node_blocks(plan_text(df))
        first_sort = min(i for i, b in blocks.items() if re.match(r"\(\d+\) Sort\b", b))
        assert sum(b.startswith(f"({i}) HashAggregate") for i, b in blocks.items() if i < first_sort) >= 2


def test_checks_do_not_number_the_facts(spark, small):
    from tidewater import jobs

    for check in (jobs.dq_unmatched_products, jobs.dq_invalid_ips, jobs.dq_sales_row_counts):
        assert "_tw_bucket" not in plan_text(check(spark, small))
