"""Jobs whose result SQL can state, compared with DuckDB over the same tables."""

from __future__ import annotations

import pytest

from deedflow.plans import jobs
from deedflow.plans import reference_sql as ref
from tests.conftest import duck, rows, sql_rows

CASES = [
    (jobs.categorise_deeds_job, ref.DEED_CATEGORY_SQL),
    (jobs.translate_deed_type_job, ref.TRANSACTION_TYPE_SQL),
    (jobs.current_village_directory_job, ref.CURRENT_VILLAGE_SQL),
    (jobs.map_villages_job, ref.ENGLISH_VILLAGE_SQL),
    (jobs.add_village_coordinates_job, ref.VILLAGE_COORDINATES_SQL),
    (jobs.map_office_code_job, ref.OFFICE_CODE_SQL),
    (jobs.merge_reviews_job, ref.LATEST_REVIEW_FIELDS_SQL),
    (jobs.latest_model_replies_job, ref.COUNTING_REPLY_SQL),
    (jobs.filter_registry_job, ref.NONZERO_REGISTRY_SQL),
    (jobs.fill_cached_coordinates_job, ref.CURRENT_CACHE_SQL),
    (jobs.format_date_cells_job, ref.RENDERED_DATES_SQL),
    (jobs.derive_period_job, ref.TRANSACTION_PERIOD_SQL),
    (jobs.load_raw_deeds_job, ref.USABLE_DEEDS_SQL),
    (jobs.pincode_from_purchaser_job, ref.BUYER_PINCODE_SQL),
    (jobs.geocode_cache_health_job, ref.CACHE_HEALTH_SQL),
    (jobs.reviewer_workload_job, ref.REVIEWER_WORKLOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    got = rows(job(spark, data_dir))
    want = sql_rows(duck(data_dir), sql)
    assert len(got) == len(want)
    assert got == want
