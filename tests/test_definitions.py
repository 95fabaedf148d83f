"""Tests that jobs with a reference SQL query return the same rows and column types as that query."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib.resources import files

import pytest

from lotline.jobs import JOBS
from tests.support.compare import assert_matches_reference_sql, run_reference_sql

JOBS_WITH_REFERENCE_SQL = [
    name for name in JOBS if (files("lotline.plans") / "sql" / f"{name}.sql").is_file()
]


@pytest.fixture(scope="module")
def comparisons(spark, request, sample, odd) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since each one uses only a single core."""
    input_dirs = {"sample": sample, "odd": odd}

    def run_comparison(name: str, city: str) -> None:
        assert_matches_reference_sql(
            JOBS[name](spark, input_dirs[city]), input_dirs[city], name
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["city"]): pool.submit(run_comparison, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name",
    ["rule_coverage", "block_vacancy_rollup", "source_agreement", "source_link_rates"],
)
def test_reports_keep_fixed_rows_on_empty_input(spark, empty, name):
    assert run_reference_sql(empty, name)
    assert_matches_reference_sql(JOBS[name](spark, empty), empty, name)


def test_edge_case_dataset_covers_every_reachable_rule(odd):
    assert {
        rule_no for _, _, rule_no, _ in run_reference_sql(odd, "classify_vacancy")
    } == {None, *range(1, 15)}
