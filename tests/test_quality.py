import pytest

from spokehouse.operators.quality import AcceptedValues, NotNull, Unique, check_report
from spokehouse.runtime import create_literal_df
from tests.comparison import assert_rows

ROWS = [
    ("a", "x|y", "member"),
    ("a|x", "y", "guest"),
    ("b", "z", "guest"),
    ("b", "z", "Member"),
    ("b", None, None),
    ("b", None, None),
    (None, "", "casual"),
    (None, "", "casual"),
]
EXPECTED_FAILURE_COUNTS = {
    NotNull("t", "key"): 2,
    NotNull("t", "part"): 2,
    Unique("t", "key"): 1,
    Unique("t", "part"): 2,
    Unique("t", "key|part"): 1,
    AcceptedValues("t", "rider", ("member", "casual")): 2,
    AcceptedValues("t", "rider", ("member", "Member", "casual", "guest")): 0,
}


@pytest.fixture
def table(spark):
    return create_literal_df(spark, ROWS, "key string, part string, rider string")


def test_report_counts_failures_for_every_check(table):
    assert_rows(
        check_report({"t": table}, list(EXPECTED_FAILURE_COUNTS)),
        [
            ("t", check.column, check.name, count, count == 0)
            for check, count in EXPECTED_FAILURE_COUNTS.items()
        ],
    )


def test_all_checks_pass_on_empty_table(table):
    report_df = check_report({"t": table.limit(0)}, list(EXPECTED_FAILURE_COUNTS))
    assert_rows(
        report_df.select("failures", "passed"),
        [(0, True)] * len(EXPECTED_FAILURE_COUNTS),
    )


@pytest.mark.parametrize("check", EXPECTED_FAILURE_COUNTS, ids=str)
def test_check_returns_one_violation_row_per_failure(table, check):
    assert check.offenders(table).count() == EXPECTED_FAILURE_COUNTS[check]
