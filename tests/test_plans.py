"""Test the physical plan properties that determine lookup performance at scale."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from shelfmark.jobs import lookups, worksets
from shelfmark.maintenance.resumable import ResumableLookup
from shelfmark.operators import linkage
from shelfmark.operators.report import match_report
from shelfmark.plans import joins
from shelfmark.plans.cells import BundleBudget, split_into_cells
from shelfmark.plans.checkpoints import BROADCAST_SETTING, stage
from tests.compare import assert_same_rows


@pytest.fixture
def plans_of_lookup(sample, monkeypatch, capsys):
    """Return a function that runs the fuzzy lookup in a session and returns the plan of each checkpointed step."""
    checkpointed_dfs = []
    original_checkpoint = DataFrame.checkpoint

    def checkpoint_spy(df):
        checkpointed_dfs.append(df)
        return original_checkpoint(df)

    def capture_plans(session):
        lookups.catalog_lookup_fuzzy_authors(session, sample.folder)
        for df in checkpointed_dfs:
            df.explain("formatted")
        return capsys.readouterr().out

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_spy)
    return capture_plans


def test_small_lookup_prunes_catalog_columns_and_avoids_shuffle_joins(
    spark, plans_of_lookup
):
    plans = plans_of_lookup(spark)
    assert re.findall(r"ReadSchema: struct<(volume_id.*)>", plans) == [
        "volume_id:string,title:string,author:string"
    ]
    assert not re.search(
        "SortMergeJoin|FlatMapGroupsInArrow|Cartesian|NestedLoop|BatchEvalPython", plans
    )


def test_large_tables_use_grid_partitioned_join(
    spark_without_broadcasts, plans_of_lookup
):
    plans = plans_of_lookup(spark_without_broadcasts)
    assert "SortMergeJoin" in plans and "FlatMapGroupsInArrow" in plans
    assert not re.search("NestedLoop|Cartesian|SinglePartition", plans)
    broadcast_keys = re.findall(
        r"BroadcastHashJoin.*\nLeft keys \[\d+\]: \[(\w+)", plans
    )
    assert set(broadcast_keys) == {
        "_key"
    }, "something other than the sizes of the grids was broadcast"
    assert not re.search(
        r"hashpartitioning\(_bundle", plans
    ), "placed bundles were shuffled a second time"


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_shuffles_each_side_once(spark, capsys, how):
    left, right = (spark.range(n).selectExpr("id % 2 AS key", "id") for n in (300, 900))
    split_into_cells(left, right, ["key"], BundleBudget(rows=100, pairs=10_000)).join(
        how
    ).explain()
    assert len(re.findall(r"\bExchange ", capsys.readouterr().out)) == 2


def test_report_rows_for_hot_key_are_distributed_across_partitions(spark):
    requests = spark.range(600).selectExpr("'Ola Ness'", "'Salt roads'", "string(id)")
    catalog = spark.range(2).selectExpr(
        "'v' || id AS volume_id", "'Salt roads.' AS title", "'Ness, Ola' AS author"
    )
    report = match_report(requests, catalog).selectExpr(
        "spark_partition_id() AS task", "match_ids"
    )
    partition_counts = report.groupBy("task", "match_ids").count().collect()
    assert {row.match_ids for row in partition_counts} == {'["v0", "v1"]'}
    assert (
        sum(row["count"] for row in partition_counts)
        == 600
        > 2 * max(row["count"] for row in partition_counts)
    )


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcasts"])
def test_index_entries_are_filtered_to_requested_authors_before_title_join(
    request, monkeypatch, session
):
    spark = request.getfixturevalue(session)
    original_title_join = linkage.title_join
    join_inputs = []

    def title_join_spy(queries, index_entries, *args):
        join_inputs.extend([queries.frame.collect(), index_entries.collect()])
        return original_title_join(queries, index_entries, *args)

    monkeypatch.setattr(linkage, "title_join", title_join_spy)
    requests = spark.sql(
        "VALUES (1, 'Ola Ness7', 'Poems'), (2, 'O. Ness7', 'Poems') AS t (request_id, author, title)"
    )
    catalog = spark.range(50).selectExpr(
        "'v' || id AS volume_id", "'Poems' AS title", "'Ola Ness' || id AS author"
    )
    assert sorted(linkage.link_tables(requests, catalog).pairs().collect()) == [
        (1, "v7"),
        (2, "v7"),
    ]
    queries, index_entries = join_inputs
    assert queries == [("ola ness7", "poems")] and {
        entry.filed_under for entry in index_entries
    } == {"ola ness7"}


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcasts"])
@pytest.mark.parametrize("short_side", ["requests", "catalog"])
def test_shared_surname_does_not_fan_out_title_join_inputs(
    request, monkeypatch, session, short_side
):
    spark = request.getfixturevalue(session)
    original_title_join = linkage.title_join
    input_counts = []

    def title_join_spy(queries, index_entries, *args):
        input_counts.extend([queries.frame.count(), index_entries.count()])
        return original_title_join(queries, index_entries, *args)

    monkeypatch.setattr(linkage, "title_join", title_join_spy)
    author_exprs = [
        "chr(65 + id % 26) || '. ' || chr(65 + id div 26) || '. Ness'",
        "'Ola' || chr(97 + id % 26) || (id div 26) || ' Ness'",
    ]
    request_author, catalog_author = (
        author_exprs if short_side == "requests" else reversed(author_exprs)
    )
    works = spark.range(60).selectExpr("id", "md5(string(id)) AS title")
    requests = works.selectExpr(
        "id AS request_id", "title", f"{request_author} AS author"
    )
    catalog = works.selectExpr(
        "'v' || id AS volume_id", "title", f"{catalog_author} AS author"
    )
    linked = linkage.link_tables(requests, catalog)
    assert sorted(linked.pairs().collect()) == [(n, f"v{n}") for n in range(60)]
    assert input_counts == [60, 60]
    assert linked.probes().count() == 60 * 60


@pytest.mark.parametrize(
    "value",
    ["text", "binary(text)", "array(binary(text))", "struct(text)", "map(1, text)"],
)
def test_broadcast_size_estimate_includes_large_values_of_any_type(spark, value):
    df = (
        spark.range(10)
        .selectExpr("repeat('x', 5000) AS text")
        .selectExpr(f"{value} AS value")
    )
    assert stage(df).size >= 10 * 5000


def test_integer_array_size_estimate_is_independent_of_digit_count(spark):
    small, large = (
        stage(spark.range(10).selectExpr(f"array_repeat({value}L, 500) AS ids"))
        for value in (1, 2**62)
    )
    assert small.size == large.size >= 10 * 500 * 8


def test_hot_key_partition_count_avoids_idle_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(100).selectExpr("0 AS key", "id")
    cells = split_into_cells(
        df, df, ["key"], BundleBudget(rows=1000, pairs=100 * 100 // cores)
    )
    assert cells.partitions == 2 * cores


def test_list_coverage_joins_catalog_to_matches_once(spark, sample):
    index_cls = linkage.CatalogIndex
    with patch.object(
        index_cls, "holdings", autospec=True, side_effect=index_cls.holdings
    ) as holdings_spy:
        assert_same_rows(
            worksets.list_coverage(spark, sample.folder), sample.list_coverage()
        )
    assert holdings_spy.call_count == 1


def test_large_request_table_is_not_shuffled_to_join_few_matches(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, 10_000)
    works = session.range(500).selectExpr(
        "id", "md5(string(id)) AS title", "'Ola Ness' AS author"
    )
    requests = works.withColumnRenamed("id", "request_id")
    catalog = works.where("id < 3")
    with patch.object(joins, "split_into_cells", wraps=split_into_cells) as shuffle_spy:
        linked = linkage.link_tables(
            requests, catalog.selectExpr("*", "'v' || id AS volume_id")
        )
    assert not linked.visits.fits_broadcast
    assert [call.args[2] for call in shuffle_spy.call_args_list] == [["bare_name"]]
    assert_same_rows(linked.pairs(), [(n, f"v{n}") for n in range(3)])


def test_resumed_lookup_does_not_recompute_catalog_index_entries(spark, tmp_path):
    works = spark.range(20).selectExpr(
        "id AS request_id", "'v' || id AS volume_id", "md5(string(id)) AS title"
    )
    works = works.selectExpr("*", "'Ola Ness' AS author")
    original_stacked = linkage.stacked
    ResumableLookup(spark, str(tmp_path), portions=2).run(works, works, stop_after=1)

    def fail_on_index_entries(columns, rows):
        return original_stacked(
            columns,
            (
                [("string(raise_error(title_key))", "title_key")]
                if columns == linkage.INDEX_ENTRY_COLUMNS
                else rows
            ),
        )

    resumed = ResumableLookup(spark, str(tmp_path), portions=2)
    with patch.object(linkage, "stacked", fail_on_index_entries):
        resumed.run(works, works)
    assert_same_rows(resumed.read(), [(n, 1, f'["v{n}"]') for n in range(20)])


def test_request_batch_does_not_recompute_catalog_names_without_initials(spark):
    catalog = spark.sql(
        "VALUES ('v1', 'Ness, Ola B.', 'Poems') AS t (volume_id, author, title)"
    )
    requests = spark.sql(
        "VALUES (1, 'O. Ness', 'Poems') AS t (request_id, author, title)"
    )
    index = linkage.index_catalog(catalog)
    batch = linkage.prepare_requests(requests)
    with patch.object(linkage, "bare_name", side_effect=AssertionError):
        assert_same_rows(linkage.link(batch, index).pairs(), [(1, "v1")])


@pytest.mark.parametrize("stored", [False, True])
@pytest.mark.parametrize(
    ("how", "most_shuffled"),
    [("inner", 1500), ("semi", 1500), ("left", 9000), ("anti", 9000)],
)
def test_large_join_prefilters_rows_before_shuffle(spark, how, most_shuffled, stored):
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, 30_000)
    df = session.range(9000).selectExpr(
        "nullif(id % 4500, 0) AS number", "'t' || id % 3 AS text", "id"
    )
    lookup = stage(df.where("id % 10 = 0").withColumnRenamed("id", "partner"))
    assert not lookup.fits_broadcast
    with patch.object(joins, "split_into_cells", wraps=split_into_cells) as shuffle_spy:
        joined_df = joins.skew_join(df, lookup, ["number", "text"], how, stored=stored)
    assert_same_rows(joined_df, df.join(lookup.frame, ["number", "text"], how))
    assert shuffle_spy.call_args.args[1].count() <= most_shuffled
