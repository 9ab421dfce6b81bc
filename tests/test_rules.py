"""Tests that jobs return the same results for custom utility codes when given matching billing rules."""

import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict

import pytest

from outfall.catalog import jobs
from outfall.config import DEFAULT_RULES, BillingRules
from outfall.plain_sql import build_plain_sql
from outfall.plans.extracts.tallies import accounts_per_cycle
from outfall.sources.schemas import SCHEMAS
from tests.awkward import generate_edge_case_tables
from tests.support import to_multiset, collect_records, get_sql_rows, write_tables

CODE_PREFIX = "§"
CODE_COLUMNS = {"acct_status", "service_code", "misc_2", "misc_16"}
PREFIXED_RULES = BillingRules(
    **{
        name: [CODE_PREFIX + code for code in codes]
        for name, codes in asdict(DEFAULT_RULES).items()
        if name != "cycles"
    }
    | {"residential_marks": [f"F{CODE_PREFIX}AM"]}
)
JOBS_WITH_RULES = [
    name
    for name, job in jobs().items()
    if (job.__kwdefaults__ or {}).get("rules") == DEFAULT_RULES and build_plain_sql(job)
]


def marked(column, cell):
    """Insert ``CODE_PREFIX`` into a code value so that only ``PREFIXED_RULES`` can match it."""
    if column not in CODE_COLUMNS or cell is None:
        return cell
    return re.sub(r"^(?=[a-z])|(?<=f)(?=am)", CODE_PREFIX, cell, flags=re.IGNORECASE)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    tables = {
        table: [tuple(map(marked, SCHEMAS[table], row)) for row in rows]
        for table, rows in generate_edge_case_tables().items()
    }
    input_dir = write_tables(tmp_path_factory.mktemp("marked"), **tables)

    def run_job(name):
        return collect_records(jobs()[name](spark, input_dir, rules=PREFIXED_RULES))

    cases = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case.callspec.params["name"]: pool.submit(run_job, **case.callspec.params)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_RULES)
def test_job_applies_custom_rules(results, awkward, name):
    rows = (row.values() for row in results[name].result())
    unprefixed_rows = (
        [
            cell.replace(CODE_PREFIX, "") if isinstance(cell, str) else cell
            for cell in row
        ]
        for row in rows
    )
    assert to_multiset(unprefixed_rows) == get_sql_rows(awkward, jobs()[name])


def test_job_uses_cycles_from_rules_unless_overridden(spark, awkward):
    def get_cycles(**options):
        counts_df = accounts_per_cycle(
            spark, awkward, rules=BillingRules(cycles=[5, 7]), **options
        )
        return {row.billing_cycle for row in counts_df.collect()}

    assert get_cycles() == {5, 7}
    assert get_cycles(cycles=[4]) == {4}
