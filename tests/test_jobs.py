"""Compare each deterministic job with its brute-force reference implementation on skewed, dirty data."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from shelfmark.analysis.catalog_quality import estimate_distinct_keys
from shelfmark.analysis.coverage import greedy_library_cover
from shelfmark.jobs.common import load_request_linkage
from shelfmark.jobs.registry import JOBS, get_reference_sql
from shelfmark.sources.tables import SCHEMAS
from tests import sample_tables
from tests.compare import assert_same_rows, row_multiset
from tests.model.jobs import ExpectedResults


@pytest.fixture(scope="module")
def results(request, sample):
    """Return futures for each selected job's schema and rows. Small jobs mostly wait, so they run concurrently."""

    def run_job(session, job):
        result_df = JOBS[job](session, sample.folder)
        return ", ".join(map(" ".join, result_df.dtypes)), result_df.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            (case["session"], case["job"]): pool.submit(
                run_job, request.getfixturevalue(case["session"]), case["job"]
            )
            for case in cases
        }


@pytest.mark.parametrize(
    ("job", "present"),
    [
        ("catalog_lookup_fuzzy_authors", "requests"),
        ("blocking_key_quality", "catalog_volumes"),
        ("request_clusters", "catalog_volumes"),
        ("approx_key_counts", "requests"),
        ("headerless_files_export", "request_lines"),
        ("delivery_overlap", "catalog_lines"),
        ("stream_dump_ingest", "requests"),
    ],
)
def test_job_handles_empty_tables(spark, tmp_path, job, present):
    sample_tables.write(
        tmp_path, {present: sample_tables.build_sample_tables()[present]}
    )
    assert_same_rows(
        JOBS[job](spark, str(tmp_path)), getattr(ExpectedResults(tmp_path), job)()
    )


@pytest.mark.parametrize(
    "job",
    [
        "catalog_typed_fields",
        "distinct_requests",
        "catalog_dump_validation",
        "record_clusters",
    ],
)
def test_job_matches_reference_sql(spark, shared, job):
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table} AS FROM '{shared.folder}/{table}.parquet'"
            )
        assert_same_rows(
            JOBS[job](spark, shared.folder),
            conn.execute(get_reference_sql(job)).fetchall(),
        )


def test_approximate_lookup_has_no_false_positives_and_high_recall(spark, shared):
    exact_pairs = {
        (request.request_id, row.volume_id)
        for request, rows in shared.fuzzy_matches
        for row in rows
    }
    approx_pairs = row_multiset(JOBS["approx_match_pairs"](spark, shared.folder))
    assert set(approx_pairs.values()) == {1}
    assert approx_pairs.keys() <= exact_pairs
    assert len(approx_pairs) >= 0.9 * len(exact_pairs)
    assert len({request for request, _ in approx_pairs}) >= 0.95 * len(
        {request for request, _ in exact_pairs}
    )


def test_approximate_lookup_matches_names_with_different_prefix_and_suffix(
    spark, tmp_path
):
    names = [
        ("Tchaikovski", "Chaikovsky, P. I."),
        ("Iurii Tynianoff", "Tynianov, Yurii"),
    ]
    requests = [
        {"request_id": n, "author": author, "title": "Letters"}
        for n, (author, _) in enumerate(names)
    ]
    catalog = [
        {"volume_id": f"v{n}", "author": heading, "title": "Letters."}
        for n, (_, heading) in enumerate(names)
    ]
    sample_tables.write(tmp_path, {"requests": requests, "catalog_volumes": catalog})
    assert_same_rows(
        JOBS["approx_match_pairs"](spark, str(tmp_path)), [(0, "v0"), (1, "v1")]
    )


def test_persisted_overrides_exclude_rejected_pairs(spark, sample, tmp_path):
    JOBS["reviewed_match_overrides"](spark, sample.folder, str(tmp_path / "out"))
    expected = [
        row for row in sample.reviewed_match_overrides() if row[2] != "rejected"
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "out")), expected)


def test_persisted_index_lookup_does_not_require_catalog(spark, sample, tmp_path):
    JOBS["catalog_key_index"](spark, sample.folder, str(tmp_path / "index"))
    sample_tables.write(
        tmp_path, {"reading_list": sample_tables.build_sample_tables()["reading_list"]}
    )
    matches_df = JOBS["key_index_lookup"](
        spark, str(tmp_path), index=str(tmp_path / "index")
    )
    assert_same_rows(matches_df, sample.key_index_lookup())


def test_distinct_estimates_above_sketch_size_are_accurate_and_ignore_duplicates(spark):
    catalog = spark.range(60_000).selectExpr(
        "'S' AS source", "'t' || id AS title", "'a' AS author", "'1' AS bib_key"
    )
    estimates, estimates_with_duplicates = (
        {row.n_title_keys for row in estimate_distinct_keys(df).collect()}
        for df in (catalog.coalesce(1), catalog.union(catalog).repartition(5))
    )
    assert estimates == estimates_with_duplicates
    assert estimates.pop() == pytest.approx(60_000, rel=0.05)


def test_greedy_library_cover_is_independent_of_candidates_per_pass(spark, sample):
    linkage = load_request_linkage(spark, sample.folder, catalog_columns=["source"])
    assert_same_rows(
        greedy_library_cover(linkage, contenders=2), sample.library_cover()
    )
