"""Entity resolution for catalog author headings.

Headings with the same name and life dates form one *profile*. Each profile is linked to at most
one higher-ranked profile: one whose name it abbreviates or spells differently, whose dates do not
conflict with its own, and with which it shares the most evidence. Since a profile has only one outgoing
edge, an undated or abbreviated heading can never merge two people with the same name. A heading with
only one date still can, so each cluster is validated as a whole and conflicting profiles are unlinked.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    when,
)

from shelfmark.functions.keys import (
    CATALOG_NOTE,
    to_forename_first,
    name_key,
    remove_annotations,
    title_key,
)
from shelfmark.functions.rows import stacked
from shelfmark.functions.similarity import name_tokens
from shelfmark.functions.text import lower
from shelfmark.operators.text_join import spelling_join
from shelfmark.plans.checkpoints import checkpoint, stage
from shelfmark.plans.components import label_clusters
from shelfmark.plans.joins import skew_join
from shelfmark.plans.ranking import first_per_group

# Powers of two, so that each kind of evidence outweighs all weaker kinds combined.
EVIDENCE_WEIGHTS = {"year": 8, "title": 4, "language": 2, "name": 1}
MIN_SPELLING_VARIANT_SIMILARITY = 0.85

# Patterns for parsing a heading like "Orvé, T. E. (Tal Ek), b. ca. 1702, author."
_DATE_SUFFIX_PATTERN = r"(?s)[,\]][a-z.\s-]*\d.*"
_ROLE_PATTERN = (
    r",\s*(?:author|comp|compiler|ed|editor|ill|illustrator|tr|translator)\.?\s*$"
)
_EMPTY_PART_PATTERN = r",\s*(?=,)|[,. ]+$"
_EXPANDED_INITIALS_PATTERN = r",\s*(?:\p{L}\p{M}*\.[\s-]*)+\(([^()]+)\)"
_ACTIVITY_DATES_PATTERN = r"(?s)\b(?:fl\.|active).*"
_BIRTH_YEAR_PATTERN = r"(?<!\bd\.\s|\bd\.\sca\.\s|-ca\.\s|-|\d)(\d{4})"
_DEATH_YEAR_PATTERN = r"(?:\bd\.\s|-)(?:ca\.\s)?(\d{4})"


def resolve_author_identities(catalog: DataFrame) -> DataFrame:
    """Resolve each distinct ``author`` heading that contains a name to a person.

    Returns:
        One row per heading: ``author``; ``person_id``, the name and dates of the person's top-ranked
        profile, shared by all of their headings; that profile's ``birth_year`` and ``death_year``;
        and the heading's ``n_volumes``.
    """
    headings = stage(_parse_headings(catalog))
    # Struct ordering ranks profiles by number of dates, then unabbreviated name tokens, then volumes.
    profile_rank_expr = (
        "struct(nvl2(birth, 1, 0) + nvl2(death, 1, 0) AS n_dates, regexp_count(name, '[^ ]{2,}') AS n_tokens, "
        "sum(n_volumes) AS n_volumes, profile_id, birth, death)"
    )
    profiles = stage(
        headings.frame.groupBy("profile_id", "name", "birth", "death").agg(
            expr(f"{profile_rank_expr} AS profile")
        )
    )
    profile_rows = skew_join(
        catalog, headings.select("author", "profile_id", "birth", "death"), "author"
    )
    evidence = checkpoint(
        skew_join(
            _extract_evidence(profile_rows),
            profiles.select("profile_id", "name", "profile"),
            "profile_id",
        )
    )

    edges = _select_best_edges(
        _find_abbreviation_candidates(evidence).union(
            _find_spelling_variant_candidates(evidence)
        )
    )
    resolved = _cluster_profiles(profiles.frame, checkpoint(edges))
    return skew_join(headings.frame, resolved, "profile_id").selectExpr(
        "author",
        "best.profile_id AS person_id",
        "best.birth AS birth_year",
        "best.death AS death_year",
        "n_volumes",
    )


def _cluster_profiles(profiles: DataFrame, edges: DataFrame) -> DataFrame:
    """Map each ``profile_id`` to its cluster's ``best`` profile, removing edges until no dates conflict.

    A cluster's birth and death years come from the top-ranked profiles that have them. Each
    iteration that finds a conflict removes at least one edge, so the loop terminates.
    """
    members = profiles.selectExpr("profile_id", "profile_id AS node")
    is_swapped = "profile.n_dates = 1 AND coalesce(birth, death) IN (born, died)"
    while True:
        clustered = checkpoint(
            label_clusters(members, edges, "person", "n_profiles").join(
                profiles, "profile_id"
            )
        )
        cluster_summaries = clustered.groupBy("person").agg(
            expr("max(profile) AS best"),
            expr("max(nvl2(birth, profile, NULL)).birth AS born"),
            expr("max(nvl2(death, profile, NULL)).death AS died"),
        )
        assignments = skew_join(clustered, cluster_summaries, "person", stored=True)
        conflicts = assignments.where(
            f"(birth != born OR death != died) AND ({is_swapped}) IS NOT TRUE"
        )
        conflicts = stage(conflicts.select("profile_id"))
        if conflicts.is_empty:
            return assignments.select("profile_id", "best")
        edges = checkpoint(
            skew_join(edges, conflicts, "profile_id", "anti", stored=True)
        )


def _parse_headings(catalog: DataFrame) -> DataFrame:
    def extract_year(pattern: str) -> Column:
        return regexp_extract("dates", pattern, 1).try_cast("int")

    stripped_name = regexp_replace(
        replace("author", lit(CATALOG_NOTE)),
        f"{_DATE_SUFFIX_PATTERN}|{_ROLE_PATTERN}|{_EMPTY_PART_PATTERN}",
        "",
    )
    expanded_name = regexp_replace(stripped_name, _EXPANDED_INITIALS_PATTERN, ", $1")
    return (
        catalog.groupBy("author")
        .agg(expr("count(DISTINCT volume_id) AS n_volumes"))
        .withColumns(
            {
                "name": name_key(to_forename_first(remove_annotations(expanded_name))),
                "dates": regexp_replace(
                    regexp_extract("author", _DATE_SUFFIX_PATTERN, 0),
                    _ACTIVITY_DATES_PATTERN,
                    "",
                ),
            }
        )
        .where("name != ''")
        .select(
            "author",
            "n_volumes",
            "name",
            extract_year(_BIRTH_YEAR_PATTERN).alias("birth"),
            extract_year(_DEATH_YEAR_PATTERN).alias("death"),
        )
        .selectExpr(
            "*",
            "name || replace(concat_ws('', ' (', string(birth), '-', string(death), ')'), ' (-)') AS profile_id",
        )
    )


def _extract_evidence(profile_rows: DataFrame) -> DataFrame:
    """Extract each profile's distinct birth and death years, languages and multi-word main titles."""
    main_title = title_key(regexp_replace("title", r"(?s)[:;/].*|, by .*", ""))
    evidence_exprs = [
        ("'year'", "'born ' || birth"),
        ("'year'", "'died ' || death"),
        ("'title'", "if(contains(main_title, ' '), main_title, NULL)"),
        ("'language'", "regexp_substr(language, '^(?!und)[a-z]{3}$')"),
        ("'name'", "''"),
    ]
    return (
        profile_rows.withColumns({"main_title": main_title, "language": lower("lang")})
        .selectExpr("profile_id", stacked(["kind", "clue"], evidence_exprs))
        .where("clue IS NOT NULL")
        .distinct()
    )


def _find_abbreviation_candidates(evidence: DataFrame) -> DataFrame:
    """For each profile and evidence value, find the top-ranked profile that shares it and abbreviates to this name."""
    initial_pattern = "([^ ])[^ ]*(?= )"
    abbreviation_exprs = [
        "name",
        f"regexp_replace(name, '(?<= ){initial_pattern}', '$1')",  # tal e orve
        f"regexp_replace(name, '{initial_pattern}', '$1')",  # t e orve
        "regexp_replace(name, ' .* ', ' ')",  # tal orve
        "if(kind = 'language', name, substring_index(name, ' ', -1))",  # orve (year or title evidence only)
    ]
    name_variants_expr = f"explode(if(kind = 'name', array(name), array_distinct(array({', '.join(abbreviation_exprs)})))) AS name"
    best_by_variant = (
        evidence.selectExpr("kind", "clue", "profile", name_variants_expr)
        .groupBy("kind", "clue", "name")
        .agg(expr("max(profile) AS other"))
    )
    return evidence.join(best_by_variant, ["kind", "clue", "name"]).select(
        "kind", "profile", "other"
    )


def _find_spelling_variant_candidates(evidence: DataFrame) -> DataFrame:
    """Find pairs of profiles with similar names that share a title, or a birth or death year and a name token.

    Years have low cardinality, so blocking on year alone would produce blocks that grow with the catalog.
    """
    blocking_tokens = when(col("kind") == "year", name_tokens("name")).otherwise(
        array(lit(""))
    )
    strong_evidence = evidence.where("kind IN ('year', 'title')").select(
        "kind", "clue", explode(blocking_tokens), "name", "profile"
    )
    join_keys = ["kind", "clue", "part"]
    join_sides = strong_evidence.toDF(
        *join_keys, "name", "profile"
    ), strong_evidence.toDF(*join_keys, "other_name", "other")
    similar_pairs = spelling_join(
        *join_sides, ("name", "other_name"), MIN_SPELLING_VARIANT_SIMILARITY, join_keys
    )
    return similar_pairs.select("kind", "profile", "other")


def _select_best_edges(candidates: DataFrame) -> DataFrame:
    same_years = " AND ".join(
        f"(profile.{field} IS NULL OR profile.{field} = other.{field})"
        for field in ("birth", "death")
    )
    # Require a shared title to link a birth-only and a death-only profile, or to allow swapped birth and death years.
    lifespan = "coalesce(profile.death - other.birth, other.death - profile.birth)"
    is_swapped = "profile.n_dates = 1 AND coalesce(profile.birth, profile.death) IN (other.birth, other.death)"
    is_plausible_lifespan = f"other.n_dates = 1 AND {lifespan} BETWEEN 15 AND 110"
    dates_compatible = f"({same_years}) OR (kind = 'title' AND (({is_plausible_lifespan}) OR ({is_swapped})))"
    weights = ", ".join(
        f"'{kind}', {weight}" for kind, weight in EVIDENCE_WEIGHTS.items()
    )
    scored = (
        candidates.where(f"other > profile AND ({dates_compatible})")
        .groupBy("profile.profile_id", "other")
        .agg(expr(f"bit_or(map({weights})[kind]) AS evidence"))
    )
    best_edges = first_per_group(
        scored, ["profile_id"], [desc("evidence"), desc("other")]
    )
    return best_edges.selectExpr("profile_id", "other.profile_id AS other_id")
