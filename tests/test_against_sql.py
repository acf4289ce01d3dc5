"""Every report that has a SQL restatement returns the same rows as DuckDB running it."""

from __future__ import annotations

import os

import pytest

from oracle import diff, duck
from quarry.plans import reports
from quarry.plans import sql as report_sql

REPORTS = {
    "text_tokens": reports.book_tokens,
    "word_frequency": reports.book_frequency,
    "silver_customer_normalize": reports.customer_normalized,
    "dq_rule_tags_customer": reports.customer_tagged,
    "quarantine_customer": reports.quarantine_customer_table,
    "comm_dq_tags": reports.comm_tagged,
    "fk_check": reports.fk_checked,
    "fk_orphans": reports.fk_orphan_rows,
    "quarantine_comm": reports.quarantine_comm_table,
}


def report(name):
    return REPORTS.get(name) or getattr(reports, name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(report_sql.all_sql()))
def test_report_matches_sql(spark, name, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    problem = diff(report(name)(spark, path), duck(path), report_sql.load(name))
    assert problem is None, problem
