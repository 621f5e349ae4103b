"""Streaming jobs over requests. No watermarks are used, so late-arriving requests are always processed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfmark.functions.keys import author_label
from shelfmark.operators.linkage import (
    CatalogIndex,
    add_request_keys,
    link,
    prepare_requests,
)
from shelfmark.operators.report import volumes_by_spelling
from shelfmark.rules import DEFAULT_RULES, MatchRules
from shelfmark.sources.batch_tables import BatchTable, KeyedTable
from shelfmark.streaming.job import StreamJob

_UTC_DAY = "date_from_unix_date(int(floor(unix_seconds(submitted_at) / 86400)))"


def answer_requests(
    requests: DataFrame,
    catalog: CatalogIndex,
    output_dir: str,
    rules: MatchRules = DEFAULT_RULES,
) -> StreamJob:
    """Append each request's matching title/author spellings and their volume IDs to a table.

    The catalog index must include ``volume_id``, ``title`` and ``author``.
    """
    schema = "request_id bigint, match_title string, match_author string, volume_ids array<string>"
    answers_table = BatchTable(requests.sparkSession, f"{output_dir}/answers", schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        linkage = link(prepare_requests(batch_df), catalog, rules)
        answers_table.append(batch_id, volumes_by_spelling(linkage, ["request_id"]))

    return StreamJob(requests, process_batch, answers_table, output_dir)


def aggregate_demand(requests: DataFrame, output_dir: str) -> StreamJob:
    """Upsert one row per requested work with its request count and first and last submission times."""
    schema = (
        "title_key string, author_keys string, n_requests bigint, first_request_id bigint, "
        "first_submitted_at timestamp, last_submitted_at timestamp"
    )
    demand_table = KeyedTable(
        requests.sparkSession,
        f"{output_dir}/register",
        schema,
        ["title_key", "author_keys"],
    )
    demand_df = (
        add_request_keys(requests, ["request_id", "submitted_at"])
        .where("wanted_title != ''")
        .groupBy(
            expr("wanted_title AS title_key"),
            author_label("name_keys").alias("author_keys"),
        )
        .agg(
            expr("count(*) AS n_requests"),
            expr(
                "min(struct(submitted_at, request_id)).request_id AS first_request_id"
            ),
            expr("min(submitted_at) AS first_submitted_at"),
            expr("max(submitted_at) AS last_submitted_at"),
        )
    )
    return StreamJob(
        demand_df,
        lambda batch_df, batch_id: demand_table.merge(batch_id, batch_df),
        demand_table,
        output_dir,
    )


def monitor_match_rate(
    requests: DataFrame,
    catalog: CatalogIndex,
    output_dir: str,
    rules: MatchRules = DEFAULT_RULES,
) -> StreamJob:
    """Upsert request counts and the match rate for each UTC submission date."""
    count_cols = ("n_requests", "n_title_only", "n_matched")
    schema = f"request_day date, {', '.join(f'{name} bigint' for name in count_cols)}, match_rate double"
    daily_table = KeyedTable(
        requests.sparkSession, f"{output_dir}/days", schema, ["request_day"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        linkage = link(prepare_requests(batch_df, ["submitted_at"]), catalog, rules)
        request_exprs = (_UTC_DAY, "1", "int(size(name_keys) = 0)")
        updates_df = (
            daily_table.read()
            .selectExpr("request_day", *count_cols, "false AS is_new")
            .union(linkage.matched_requests().selectExpr(*request_exprs, "1", "true"))
            .union(linkage.unmatched_requests().selectExpr(*request_exprs, "0", "true"))
            .groupBy("request_day")
            .agg(
                *(expr(f"sum({name}) AS {name}") for name in count_cols),
                expr("any(is_new) AS changed"),
            )
            .where("changed")
        )
        daily_table.merge(
            batch_id,
            updates_df.selectExpr(
                "request_day", *count_cols, "n_matched / n_requests AS match_rate"
            ),
        )

    return StreamJob(requests, process_batch, daily_table, output_dir)
