"""Check job results on typical, edge-case and empty input tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from queixario.jobs import JOBS

# The reference SQL cannot specify values for these columns; other tests cover them.
SURROGATE_KEYS = {"id_tempo", "id_instituicao", "id_risco", "id_irregularidade"}
UNSPECIFIED_COLUMNS = {"motivo", "metadata", "data_processamento", *SURROGATE_KEYS}
APPROXIMATE_RESULTS = {
    "approx_index_quantiles",
    "approx_irregularity_reach",
    "irregularity_topic_grouping",
    "macro_category_classifier",
    "ombudsman_grade_estimate",
    "pdf_content_extraction",
}


@pytest.fixture(scope="module")
def inputs(spark, strained, small_dir, awkward_dir, empty_dir):
    return {
        "ordinary": (spark, small_dir),
        "awkward": (strained, awkward_dir),
        "empty": (spark, empty_dir),
    }


@pytest.fixture(scope="module")
def results(request, inputs):
    """Run the selected jobs concurrently, since a single job leaves most cores idle on small data."""

    def run_job(job, tables):
        return JOBS[job](*inputs[tables]).toArrow()

    selected_cases = (
        test.callspec.params
        for test in request.session.items
        if "results" in test.fixturenames
    )
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["job"], case["tables"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", sorted(APPROXIMATE_RESULTS))
@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_approximate_job_handles_edge_case_and_empty_inputs(results, job, tables):
    assert (results[job, tables].result().num_rows == 0) == (tables == "empty")
