"""Brute-force, in-memory reference implementations of the jobs with deterministic output.

Every public method of :class:`ExpectedResults` is named after a job and returns that job's expected rows.
"""

import math
import re
from collections import Counter, defaultdict
from datetime import timedelta
from functools import cached_property
from itertools import combinations, product
from types import SimpleNamespace

import pyarrow.parquet as pq

from shelfmark.sources.tables import CATALOG_COLUMNS, REQUEST_TEXT_COLUMNS, SCHEMAS
from tests.model import files, rules
from tests.model.rules import (
    author_key,
    name_keys,
    passes,
    tidy,
    title_key,
    title_score,
)


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def values(row, columns):
    return tuple(getattr(row, column) for column in columns)


def ids(rows):
    return sorted({row.volume_id for row in rows} - {None})


def format_volume_ids(rows):
    return "[" + ", ".join(f'"{volume_id}"' for volume_id in ids(rows)) + "]"


def is_open(row):
    return row.access == "allow"


def parse_year(row):
    text = row.rights_date_used or ""
    return int(text) if re.fullmatch("[0-9]{4}", text) and text != "9999" else None


def split_identifiers(field):
    return {part.strip(" ") for part in (field or "").split(",")} - {""}


def wanted(request):
    return title_key(tidy(request.title))


def held(row):
    return title_key(row.title)


def filed(row):
    return author_key(row.author)


def spelling(row):
    return row.title, row.author


def work(request):
    return wanted(request), "; ".join(sorted(set(name_keys(request.author)) - {""}))


def key_with_most_volumes(groups):
    return min(groups, key=lambda key: (-len(ids(groups[key])), key))


def clusters(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return [(node, min(members), len(members)) for node, members in components.items()]


class BruteForceCatalog:
    """In-memory catalog that matches requests against its rows by linear scan."""

    def __init__(self, rows):
        self.by_author = group_rows(rows, filed)

    def under(self, author, fuzzy=None):
        keys = name_keys(author)
        return [
            row
            for key, rows in self.by_author.items()
            if rules.authors_match(keys, key, fuzzy)
            for row in rows
        ]

    def matching(self, author, title, threshold=0.7, fuzzy=None):
        key = title_key(tidy(title))
        return [
            row
            for row in self.under(author, fuzzy)
            if passes(title_score(key, held(row)), threshold)
        ]

    def report(self, records, threshold=0.7, fuzzy=None):
        for record in {tuple(map(tidy, record)) for record in records}:
            rows_by_spelling = group_rows(
                self.matching(*record[:2], threshold, fuzzy), spelling
            )
            for title_author, rows in (rows_by_spelling or {(None, None): []}).items():
                yield (*record, *title_author, format_volume_ids(rows))


class Tables:
    """Input tables loaded from a data directory, with cached intermediate results shared across jobs."""

    def __init__(self, data_dir):
        self.folder = str(data_dir)
        for name in SCHEMAS:
            rows = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
            setattr(self, name, [SimpleNamespace(**row) for row in rows])
        self.shelves = BruteForceCatalog(self.catalog_volumes)

    @cached_property
    def matches(self):
        return [
            (request, self.shelves.matching(request.author, request.title))
            for request in self.requests
        ]

    @cached_property
    def fuzzy_matches(self):
        return [
            (r, self.shelves.matching(r.author, r.title, fuzzy=0.7))
            for r in self.requests
        ]

    @cached_property
    def unmatched(self):
        return [request for request, rows in self.matches if not rows]

    @cached_property
    def request_records(self):
        return [values(request, REQUEST_TEXT_COLUMNS) for request in self.requests]

    @cached_property
    def requested_names(self):
        return {
            key for request in self.requests for key in name_keys(request.author)
        } - {""}

    @cached_property
    def author_keys(self):
        return set(self.shelves.by_author) - {None}

    @cached_property
    def winning_updates(self):
        return {
            u.volume_id: u
            for u in sorted(
                self.catalog_updates, key=lambda u: (u.changed_at, u.update_id)
            )
        }

    @cached_property
    def clear_reviews(self):
        conclusive = [
            review
            for review in self.pair_reviews
            if review.verdict in ("match", "nonmatch")
        ]
        return sorted(
            conclusive, key=lambda review: (review.reviewed_at, review.review_id)
        )

    @cached_property
    def labels(self):
        return {
            review.pair_id: review.verdict == "match" for review in self.clear_reviews
        }

    @cached_property
    def judged(self):
        evaluated_pairs = []
        for pair in self.candidate_pairs:
            titles = title_key(tidy(pair.request_title)), title_key(pair.volume_title)
            authors = name_keys(pair.request_author), author_key(pair.volume_author)
            match_fields = {
                "titles": titles,
                "authors": authors,
                "title_matched": passes(title_score(*titles), 0.7),
                "author_matched": rules.authors_match(*authors),
            }
            evaluated_pairs.append(SimpleNamespace(**vars(pair), **match_fields))
        return evaluated_pairs


class ExpectedResults(Tables):
    def catalog_lookup_files(self):
        catalog = BruteForceCatalog(
            map(files.dump_row, files.data_lines(self.catalog_lines))
        )
        return catalog.report(self.request_file_load())

    def headerless_files_export(self):
        padded_rows = (
            [*line.raw_line.split("\t"), *[""] * 26]
            for line in files.data_lines(self.catalog_lines)
        )
        rows = (
            {name: field or None for name, field in zip(CATALOG_COLUMNS, row)}
            for row in padded_rows
            if row[0]
        )
        catalog = BruteForceCatalog(SimpleNamespace(**row) for row in rows)
        return {
            (row.volume_id, tidy(title), row.title, tidy(author), row.author)
            for author, title, *_ in self.request_file_load()
            for row in catalog.matching(author, title)
        }

    def delivery_overlap(self):
        rows_by_author = group_rows(
            (row for row in self.catalog_volumes if held(row) and filed(row)), filed
        )
        delivery_rows = map(files.dump_row, files.data_lines(self.catalog_lines))
        for volume_id, rows in group_rows(
            (row for row in delivery_rows if row.volume_id), lambda row: row.volume_id
        ).items():
            keys = {(held(row), filed(row)) for row in rows if held(row) and filed(row)}
            copies = [
                (not is_open(copy), copy.volume_id)
                for (title, author), catalog_author in product(keys, rows_by_author)
                if rules.authors_match([author], catalog_author)
                for copy in rows_by_author[catalog_author]
                if passes(title_score(title, held(copy)), 0.7)
            ]
            yield (
                (volume_id, "held", min(copies)[1])
                if copies
                else (volume_id, "new" if keys else "unusable", None)
            )

    def catalog_lookup_report(self):
        return self.shelves.report(self.request_records)

    def catalog_lookup_fuzzy_authors(self):
        return self.shelves.report(self.request_records, fuzzy=0.7)

    def catalog_lookup_strict(self):
        return self.shelves.report(self.request_records, 0.9, fuzzy=0.8)

    def reading_list_lookup(self):
        return self.shelves.report(
            (entry.author, entry.title, entry.note) for entry in self.reading_list
        )

    def reading_list_title_only(self):
        return [
            row[1:]
            for row in self.shelves.report(
                (None, entry.title) for entry in self.reading_list
            )
        ]

    def match_report_file(self):
        return [
            tuple(rules.trim(value or "") or None for value in row)
            for row in self.reading_list_lookup()
        ]

    def match_export_flat(self):
        return {
            (v.volume_id, tidy(r.title), v.title, tidy(r.author), v.author)
            for r, rows in self.matches
            for v in rows
        }

    def catalog_lookup_resumable(self):
        return [
            (request.request_id, len(ids(rows)), format_volume_ids(rows))
            for request, rows in self.matches
        ]

    def match_pairs(self):
        return {
            (request.request_id, row.volume_id)
            for request, rows in self.matches
            for row in rows
        }

    def isbn_lookup(self):
        def normalize_isbn(text):
            return re.sub("[^0-9xX]", "", text or "").upper()

        rows_by_isbn = defaultdict(list)
        for row in self.catalog_volumes:
            for isbn in (row.isbn or "").split(","):
                rows_by_isbn[normalize_isbn(isbn)].append(row)
        for request, matched_rows in self.matches:
            if len(normalize_isbn(request.isbn)) in (10, 13):
                for volume_id, rows in group_rows(
                    rows_by_isbn[normalize_isbn(request.isbn)],
                    lambda row: row.volume_id,
                ).items():
                    yield request.request_id, volume_id, normalize_isbn(
                        request.isbn
                    ), any(row in matched_rows for row in rows)

    def approx_reordered_titles(self):
        words_by_title = {
            key: rules.words(key) for key in map(held, self.catalog_volumes)
        }
        for request in self.requests:
            query_words = rules.words(wanted(request))
            for key, words in words_by_title.items():
                if min(len(query_words), len(words)) >= 3 and 10 * len(
                    query_words & words
                ) >= 7 * len(query_words | words):
                    yield request.request_id, key, len(query_words & words) / len(
                        query_words | words
                    )

    def weighted_title_search(self):
        words_by_title = {
            key: rules.words(key) for key in map(held, self.catalog_volumes) if key
        }
        doc_freq = Counter(word for words in words_by_title.values() for word in words)

        def squared_norm(words):
            return math.fsum(
                (math.log((len(words_by_title) + 1) / (doc_freq[word] + 1)) + 1) ** 2
                for word in words
            )

        for entry in self.reading_list:
            query_words = rules.words(wanted(entry)) & doc_freq.keys()
            hits = [
                (
                    key,
                    squared_norm(query_words & w)
                    / math.sqrt(squared_norm(query_words) * squared_norm(w)),
                )
                for key, w in words_by_title.items()
                if query_words & w
            ]
            for rank, hit in enumerate(
                sorted(hits, key=lambda hit: (-round(hit[1], 9), hit[0]))[:5], 1
            ):
                yield entry.entry_id, rank, *hit

    def catalog_dump_load(self):
        return [
            values(files.dump_row(line), CATALOG_COLUMNS)
            for line in files.data_lines(self.catalog_lines)
        ]

    def catalog_dump_validation(self):
        seen_ids = set()
        for line in files.data_lines(self.catalog_lines):
            fields = line.raw_line.split("\t")
            padded = fields + [""] * 26
            violations = {
                "too_few_fields": len(fields) < 26,
                "too_many_fields": len(fields) > 26,
                "missing_id": not padded[0],
                "bad_timestamp": padded[14] and files.timestamp(padded[14]) is None,
                "bad_flag": padded[15] and files.parse_int(padded[15]) is None,
                "unclosed_quote": any(
                    field.startswith('"') and field.count('"') == 1 for field in fields
                ),
                "repeated_id": padded[0] and padded[0] in seen_ids,
            }
            seen_ids.add(padded[0])
            yield from (
                (line.line_id, name, line.file_name, len(fields))
                for name in violations
                if violations[name]
            )

    def request_file_load(self):
        return list(map(files.request_record, files.data_lines(self.request_lines)))

    def catalog_typed_fields(self):
        for row in self.catalog_volumes:
            yield row.volume_id, is_open(row), *map(
                files.identifier_set, values(row, files.IDENTIFIER_COLUMNS)
            )

    def request_preview(self):
        distinct = {tuple(map(tidy, record)) for record in self.request_records}
        return sorted(
            distinct, key=lambda row: [(value is not None, value) for value in row]
        )[:10]

    def fold_accents(self):
        return [
            (v.volume_id, *map(rules.fold, (v.title, v.author, v.imprint)))
            for v in self.catalog_volumes
        ]

    def title_keys(self):
        counts = Counter(("catalog", row.title) for row in self.catalog_volumes)
        counts.update(("request", tidy(request.title)) for request in self.requests)
        return [
            (side, title, title_key(title), n) for (side, title), n in counts.items()
        ]

    def catalog_heading_cleanup(self):
        return [
            (author, rules.clean_heading(author))
            for author in {v.author for v in self.catalog_volumes} - {None}
        ]

    def catalog_author_keys(self):
        return [
            (a, rules.reorder_name(heading), author_key(a))
            for a, heading in self.catalog_heading_cleanup()
        ]

    def request_author_keys(self):
        for request in self.requests:
            authors = list(
                enumerate(
                    zip(rules.names(request.author), name_keys(request.author)), 1
                )
            )
            yield from (
                (request.request_id, position, *name_and_key)
                for position, name_and_key in authors or [(0, (None, None))]
            )

    def ranked_matches(self):
        for request, rows in self.matches:
            key, best_by_volume = wanted(request), {}
            scored = [
                (-title_score(key, held(v)), abs(len(key) - len(held(v))), v.volume_id)
                for v in rows
            ]
            for neg_score, length_diff, volume_id in sorted(scored):
                best_by_volume.setdefault(
                    volume_id, (volume_id, -neg_score, length_diff)
                )
            yield from (
                (request.request_id, rank, *hit)
                for rank, hit in enumerate(list(best_by_volume.values())[:3], 1)
            )

    def preferred_copy(self):
        for request, rows in self.matches:
            best = min(
                rows,
                key=lambda v: (
                    not is_open(v),
                    parse_year(v) is None,
                    parse_year(v),
                    v.volume_id,
                ),
                default=None,
            )
            yield request.request_id, *(
                (best.volume_id, is_open(best), parse_year(best))
                if best
                else [None] * 3
            )

    def workset_export(self):
        hits = [
            (e.entry_id, row)
            for e in self.reading_list
            for row in self.shelves.matching(e.author, e.title)
        ]
        for volume_id, volume_hits in group_rows(
            hits, lambda hit: hit[1].volume_id
        ).items():
            yield volume_id, all(is_open(row) for _, row in volume_hits), sorted(
                {entry_id for entry_id, _ in volume_hits}
            )

    def workset_expansion(self):
        rows_with_oclc = [
            (row, split_identifiers(row.oclc_num)) for row in self.catalog_volumes
        ]
        for request, rows in self.matches:
            bib_keys = {row.bib_key for row in rows if row.bib_key}
            matched_oclc_nums = {
                number for row in rows for number in split_identifiers(row.oclc_num)
            }
            link_types = {
                row.volume_id: "number"
                for row, oclc_nums in rows_with_oclc
                if matched_oclc_nums & oclc_nums
            }
            link_types.update(
                {
                    row.volume_id: "record"
                    for row in self.catalog_volumes
                    if row.bib_key in bib_keys
                }
            )
            link_types.update(dict.fromkeys(ids(rows), "match"))
            yield from ((request.request_id, *link) for link in link_types.items())

    def workset_profile(self):
        matched_row_ids = {id(row) for _, rows in self.matches for row in rows}
        groups = defaultdict(list)
        for row in self.catalog_volumes:
            language = "und" if row.lang is None else row.lang.lower()
            groups[
                "decade",
                language,
                None if parse_year(row) is None else parse_year(row) // 10 * 10,
            ].append(row)
            groups["lang", language, None].append(row)
            groups["all", None, None].append(row)
        for group, rows in groups.items():
            n_matched = len(ids(row for row in rows if id(row) in matched_row_ids))
            yield *group, len(ids(rows)), n_matched, n_matched / len(ids(rows))

    def list_coverage(self):
        for list_name, results in group_rows(
            self.matches, lambda match: tidy(match[0].list_name)
        ).items():
            matched = [rows for _, rows in results if rows]
            n_open = sum(any(map(is_open, rows)) for rows in matched)
            n_volumes = len(ids(row for rows in matched for row in rows))
            yield list_name, len(results), len(matched), n_open, n_volumes, len(
                matched
            ) / len(results)

    def library_cover(self):
        uncovered = [{row.source for row in rows} - {None} for _, rows in self.matches]
        selected, n_covered = [], 0
        while gains := Counter(source for sources in uncovered for source in sources):
            best = min(gains, key=lambda source: (-gains[source], source))
            n_covered += gains[best]
            selected.append((len(selected) + 1, best, gains[best], n_covered))
            uncovered = [sources for sources in uncovered if best not in sources]
        return selected

    def unmatched_reasons(self):
        for request in self.unmatched:
            reasons = {
                "no_title": wanted(request) is None,
                "title_not_found": not name_keys(request.author),
                "unusable_author": not any(name_keys(request.author)),
                "author_not_found": not self.shelves.under(request.author),
                "title_not_under_author": True,
            }
            yield request.request_id, next(
                reason for reason, applies in reasons.items() if applies
            )

    def near_miss_titles(self):
        for request in self.unmatched:
            if name_keys(request.author) and (request_key := wanted(request)):
                rows_by_title = group_rows(
                    filter(held, self.shelves.under(request.author)), held
                )
                for key in sorted(
                    rows_by_title, key=lambda key: (-title_score(request_key, key), key)
                )[:1]:
                    yield request.request_id, key, title_score(request_key, key), len(
                        ids(rows_by_title[key])
                    )

    def most_wanted_missing(self):
        works = [
            (
                *key,
                len({tidy(request.list_name) for request in requests} - {None}),
                len(requests),
            )
            for key, requests in group_rows(
                filter(wanted, self.unmatched), work
            ).items()
        ]
        return [
            (rank, *row)
            for rank, row in enumerate(
                sorted(works, key=lambda w: (-w[2], -w[3], w))[:100], 1
            )
        ]

    def ambiguous_requests(self):
        for request, rows in self.matches:
            rows_by_author = group_rows(filter(filed, rows), filed)
            if len(rows_by_author) > 1:
                top_author = key_with_most_volumes(rows_by_author)
                yield request.request_id, len(rows_by_author), len(
                    ids(filter(filed, rows))
                ), top_author, len(ids(rows_by_author[top_author]))

    def overbroad_catalog_titles(self):
        hits = {
            (held(v), wanted(r), r.request_id, v.volume_id)
            for r, rows in self.matches
            for v in rows
        }
        title_stats = [
            (
                key,
                len({hit[1] for hit in title_hits}),
                len({hit[2] for hit in title_hits}),
                len(title_hits),
            )
            for key, title_hits in group_rows(hits, lambda hit: hit[0]).items()
        ]
        overbroad = sorted(
            (stats for stats in title_stats if stats[1] > 1),
            key=lambda t: (-t[1], -t[3], t),
        )
        return [(rank, *stats) for rank, stats in enumerate(overbroad[:100], 1)]

    def fuzzy_author_gain(self):
        for (request, baseline_rows), (_, fuzzy_rows) in zip(
            self.matches, self.fuzzy_matches
        ):
            names = name_keys(request.author)
            for key, rows in group_rows(fuzzy_rows, filed).items():
                if not rules.authors_match(names, key):
                    yield request.request_id, key, rules.best_name_similarity(
                        names, key
                    ), len(ids(rows)), not baseline_rows

    def title_threshold_sweep(self):
        for entry, percent in product(self.reading_list, range(50, 101, 10)):
            rows = self.shelves.matching(entry.author, entry.title, percent / 100)
            yield entry.entry_id, percent, len(ids(rows)), len(set(map(held, rows)))

    def blocking_key_quality(self):
        schemes = {
            "title_start": lambda title, name: title[:4],
            "title_word": lambda title, name: title.split(" ")[0],
            "last_name": lambda title, name: name.split(" ")[-1],
        }
        n_matches = sum(len(rows) for _, rows in self.matches)
        for scheme, blocking_fn in schemes.items():
            catalog_blocks = {
                id(row): blocking_fn(held(row) or "", filed(row) or "")
                for row in self.catalog_volumes
            }
            block_sizes = Counter(catalog_blocks.values())
            n_candidates = 0
            n_retained = 0
            for request, rows in self.matches:
                if request_block := blocking_fn(
                    wanted(request) or "", (*name_keys(request.author), "")[0]
                ):
                    n_candidates += block_sizes[request_block]
                    n_retained += sum(
                        catalog_blocks[id(row)] == request_block for row in rows
                    )
            yield scheme, n_candidates, n_matches, n_retained, (
                n_retained / n_matches if n_matches else None
            )

    def author_bibliography(self):
        for name in self.requested_names:
            keys = [key for key in self.author_keys if rules.authors_match([name], key)]
            rows = [row for key in keys for row in self.shelves.by_author[key]]
            n_titles = len(set(map(held, rows)) - {None})
            yield name, len(keys), n_titles, len(ids(rows)), len(
                ids(filter(is_open, rows))
            )

    def author_spelling_suggestions(self):
        for name in self.requested_names:
            if not any(rules.authors_match([name], key) for key in self.author_keys):
                scored = [
                    (key, rules.name_similarity(name, key)) for key in self.author_keys
                ]
                suggestions = sorted(
                    (hit for hit in scored if passes(hit[1], 0.7)),
                    key=lambda hit: (-hit[1], hit),
                )
                yield from (
                    (name, rank, *hit) for rank, hit in enumerate(suggestions[:3], 1)
                )

    def request_clusters(self):
        def is_linked(a, b):
            if not name_keys(a.author) and not name_keys(b.author):
                return wanted(a) == wanted(b)
            shared_names = set(name_keys(a.author)) & set(name_keys(b.author))
            return any(shared_names) and passes(title_score(wanted(a), wanted(b)), 0.7)

        pairs = combinations(filter(wanted, self.requests), 2)
        edges = [(a.request_id, b.request_id) for a, b in pairs if is_linked(a, b)]
        return clusters([request.request_id for request in self.requests], edges)

    def catalog_match_readiness(self):
        issue_checks = [
            lambda row: held(row) is None,
            lambda row: held(row) == "",
            lambda row: held(row) and " " not in held(row),
            lambda row: not rules.trim(row.author or ""),
            lambda row: rules.trim(row.author or "") and filed(row) is None,
            lambda row: re.search("[0-9]", filed(row) or ""),
        ]
        for source, rows in group_rows(
            self.catalog_volumes, lambda row: row.source
        ).items():
            yield source, len(rows), len(ids(rows)), *(
                len(list(filter(has_issue, rows))) for has_issue in issue_checks
            )

    def catalog_duplicate_titles(self):
        for key in self.author_keys:
            rows_by_title = group_rows(filter(held, self.shelves.by_author[key]), held)
            for a, b in combinations(sorted(rows_by_title), 2):
                if passes(title_score(a, b), 0.9):
                    yield key, a, b, title_score(a, b), len(ids(rows_by_title[a])), len(
                        ids(rows_by_title[b])
                    )

    def identifier_conflicts(self):
        rows_by_identifier = defaultdict(list)
        for row, id_type in product(
            filter(held, self.catalog_volumes), files.IDENTIFIER_COLUMNS
        ):
            for value in split_identifiers(getattr(row, id_type)):
                rows_by_identifier[id_type, value].append(row)
        for identifier, rows in rows_by_identifier.items():
            rows_by_title = group_rows(rows, held)
            top_title = key_with_most_volumes(rows_by_title)
            if n_conflicts := sum(
                not passes(title_score(key, top_title), 0.7) for key in rows_by_title
            ):
                yield *identifier, top_title, len(rows_by_title), n_conflicts, len(
                    ids(rows)
                )

    def approx_key_counts(self):
        rows_by_source = group_rows(
            self.catalog_volumes, lambda row: ("source", row.source)
        )
        for group, rows in {
            **rows_by_source,
            ("all", None): self.catalog_volumes,
        }.items():
            key_fns = (held, filed, lambda row: row.bib_key)
            yield *group, len(rows), *(
                len(set(map(key_fn, rows)) - {None}) for key_fn in key_fns
            )

    def approx_frequent_tokens(self):
        for field, key_fn in {"title": held, "author": filed}.items():
            counts = Counter(
                token
                for row in self.catalog_volumes
                for token in rules.tokens(key_fn(row) or "")
            )
            yield from (
                (field, token, n)
                for token, n in counts.items()
                if 200 * n >= len(self.catalog_volumes)
            )

    def author_heading_variants(self):
        for key in self.author_keys:
            headings = group_rows(self.shelves.by_author[key], lambda row: row.author)
            if len(headings) > 1:
                yield key, sorted(headings), key_with_most_volumes(headings), len(
                    ids(self.shelves.by_author[key])
                )

    def record_clusters(self):
        rows = [row for row in self.catalog_volumes if row.bib_key is not None]
        first_bib_keys = {}
        edges = [
            (row.bib_key, first_bib_keys.setdefault((id_type, value), row.bib_key))
            for row, id_type in product(rows, ("oclc_num", "isbn", "issn"))
            for value in split_identifiers(getattr(row, id_type))
        ]
        return clusters({row.bib_key for row in rows}, edges)

    def author_name_clusters(self):
        multi_token_keys = [
            key for key in self.author_keys if len(rules.tokens(key)) > 1
        ]
        return clusters(
            self.author_keys,
            [
                pair
                for pair in combinations(multi_token_keys, 2)
                if rules.is_token_subset(*pair)
            ],
        )

    def catalog_key_index(self):
        for keys, rows in group_rows(
            self.catalog_volumes, lambda row: (held(row), filed(row))
        ).items():
            if keys[0] is not None:
                yield *keys, ids(rows), len(ids(rows)), len(set(map(spelling, rows)))

    def key_index_lookup(self):
        return [
            (entry_id, volume_id)
            for volume_id, _, entry_ids in self.workset_export()
            for entry_id in entry_ids
        ]

    def catalog_upsert(self):
        def latest_first_key(row):
            neg_timestamp = (
                -row.rights_timestamp.timestamp() if row.rights_timestamp else math.inf
            )
            return neg_timestamp, [
                (value is not None, value) for value in values(row, CATALOG_COLUMNS)
            ]

        for volume_id, rows in group_rows(
            self.catalog_volumes, lambda row: row.volume_id
        ).items():
            if volume_id not in self.winning_updates:
                yield *values(
                    min(rows, key=latest_first_key), CATALOG_COLUMNS
                ), None, None
        for update in self.winning_updates.values():
            yield values(update, [*CATALOG_COLUMNS, "update_id", "changed_at"])

    def match_refresh(self):
        unchanged = [
            row
            for row in self.catalog_volumes
            if row.volume_id not in self.winning_updates
        ]
        updated_catalog = BruteForceCatalog(
            [*unchanged, *self.winning_updates.values()]
        )
        old_pairs = self.match_pairs()
        new_pairs = {
            (r.request_id, v.volume_id)
            for r in self.requests
            for v in updated_catalog.matching(r.author, r.title)
        }
        pairs_by_status = {
            "kept": old_pairs & new_pairs,
            "gained": new_pairs - old_pairs,
            "lost": old_pairs - new_pairs,
        }
        return [
            (*pair, status)
            for status, pairs in pairs_by_status.items()
            for pair in pairs
        ]

    def reviewed_match_overrides(self):
        pairs_by_id = {
            pair.pair_id: (pair.request_id, pair.volume_id)
            for pair in self.candidate_pairs
        }
        latest_reviews = {
            pairs_by_id[review.pair_id]: review
            for review in self.clear_reviews
            if review.pair_id in pairs_by_id
        }
        automatic_pairs = self.match_pairs()
        yield from (
            (*pair, "automatic", None)
            for pair in automatic_pairs - latest_reviews.keys()
        )
        for pair, review in latest_reviews.items():
            if review.verdict == "match":
                yield *pair, (
                    "confirmed" if pair in automatic_pairs else "added"
                ), review.review_id
            elif pair in automatic_pairs:
                yield *pair, "rejected", review.review_id

    def pair_title_match(self):
        for pair in self.judged:
            metrics = [None] * 3
            if None not in pair.titles:
                distance = rules.title_edit_distance(*pair.titles)
                metrics = (
                    rules.contains_at_word_boundaries(*pair.titles),
                    distance,
                    rules.similarity(distance, min(map(len, pair.titles))),
                )
            yield pair.pair_id, *metrics, title_score(*pair.titles), pair.title_matched

    def pair_author_match(self):
        for pair in self.judged:
            names, key = pair.authors
            is_subset = any(rules.is_token_subset(name, key or "") for name in names)
            yield pair.pair_id, len(names), key in names, is_subset, pair.author_matched

    def pair_author_fuzzy(self):
        for pair in self.judged:
            fuzzy_matched = rules.authors_match(*pair.authors, 0.7)
            yield pair.pair_id, rules.best_name_similarity(
                *pair.authors
            ), pair.author_matched, fuzzy_matched

    def rule_accuracy_grid(self):
        grid = []
        for percent, author_rule in product(
            range(50, 101, 10), ["60", "70", "80", "90", "off"]
        ):
            fuzzy, confusion_matrix = (
                None if author_rule == "off" else int(author_rule) / 100
            ), Counter()
            for p in self.judged:
                predicted = passes(
                    title_score(*p.titles), percent / 100
                ) and rules.authors_match(*p.authors, fuzzy)
                confusion_matrix[predicted, self.labels.get(p.pair_id)] += 1
            tp, fp, fn, tn = (
                confusion_matrix[cell] for cell in product([True, False], repeat=2)
            )
            f1 = 2 * tp / (2 * tp + fp + fn or 1)
            grid.append((percent, author_rule, tp, fp, fn, tn, f1))
        best = max(reversed(grid), key=lambda row: row[-1])
        return [(*row, row is best) for row in grid]

    def learned_match_weights(self):
        def get_agreement_pattern(pair):
            shared_words = [
                word
                for word in rules.words(pair.titles[0]) & rules.words(pair.titles[1])
                if len(word) > 3
            ]
            author_agrees = bool(pair.authors[0]) and rules.authors_match(
                *pair.authors, 0.7
            )
            return pair.title_matched, author_agrees, len(shared_words) > 1

        def posterior(pattern):
            p_match = prior * math.prod(
                p if agrees else 1 - p for agrees, p in zip(pattern, m_probs)
            )
            p_nonmatch = (1 - prior) * math.prod(
                p if agrees else 1 - p for agrees, p in zip(pattern, u_probs)
            )
            return p_match / (p_match + p_nonmatch)

        def clipped_weighted_mean(numbers, weights):
            return min(0.999, max(0.001, math.sumprod(numbers, weights) / sum(weights)))

        patterns = list(map(get_agreement_pattern, self.judged))
        prior, m_probs, u_probs = 0.1, [0.9] * 3, [0.1] * 3
        for _ in range(25 if patterns else 0):
            weights = list(map(posterior, patterns))
            prior = clipped_weighted_mean(weights, [1] * len(weights))
            m_probs = [
                clipped_weighted_mean(column, weights) for column in zip(*patterns)
            ]
            u_probs = [
                clipped_weighted_mean(column, [1 - weight for weight in weights])
                for column in zip(*patterns)
            ]
        return [
            (pair.pair_id, *pattern, posterior(pattern))
            for pair, pattern in zip(self.judged, patterns)
        ]

    def stream_dump_ingest(self):
        for file_name, lines in group_rows(
            files.data_lines(self.catalog_lines), lambda line: line.file_name
        ).items():
            rows = list(map(files.dump_row, lines))
            latest_timestamp = max(
                filter(None, (row.rights_timestamp for row in rows)), default=None
            )
            n_open = sum(row.access for row in rows)
            n_no_author = sum(row.author is None for row in rows)
            yield file_name, len(rows), len(
                ids(rows)
            ), n_open, n_no_author, latest_timestamp

    def stream_request_lookup(self):
        for request, matched_rows in self.matches:
            for title_author, rows in (
                group_rows(matched_rows, spelling) or {(None, None): []}
            ).items():
                yield request.request_id, *title_author, ids(rows)

    def stream_request_demand(self):
        for key, requests in group_rows(filter(wanted, self.requests), work).items():
            submissions = sorted(
                (request.submitted_at, request.request_id) for request in requests
            )
            yield *key, len(submissions), submissions[0][1], submissions[0][
                0
            ], submissions[-1][0]

    def stream_daily_match_rate(self):
        for day, results in group_rows(
            self.matches, lambda match: match[0].submitted_at.date()
        ).items():
            n_title_only = sum(not name_keys(request.author) for request, _ in results)
            n_matched = sum(bool(rows) for _, rows in results)
            yield day, len(results), n_title_only, n_matched, n_matched / len(results)

    def stream_reading_list_alerts(self):
        update_catalog = BruteForceCatalog(self.catalog_updates)
        for entry in self.reading_list:
            existing_ids = ids(self.shelves.matching(entry.author, entry.title))
            for volume_id, updates in group_rows(
                update_catalog.matching(entry.author, entry.title),
                lambda u: u.volume_id,
            ).items():
                if volume_id not in existing_ids:
                    yield entry.entry_id, volume_id, min(
                        u.changed_at for u in updates
                    ), len({u.update_id for u in updates})

    def stream_volume_keys(self):
        return [
            (v, u.update_id, u.changed_at, held(u), filed(u), is_open(u))
            for v, u in self.winning_updates.items()
        ]

    def stream_request_fulfilment(self):
        update_catalog = BruteForceCatalog(
            {
                update.update_id: update
                for update in filter(is_open, self.catalog_updates)
            }.values()
        )
        for request in self.requests:
            for update in update_catalog.matching(request.author, request.title):
                wait_time = update.changed_at - request.submitted_at
                if timedelta(0) <= wait_time <= timedelta(hours=720):
                    yield request.request_id, update.update_id, update.volume_id, wait_time // timedelta(
                        seconds=1
                    )


FIXED_OUTPUT_JOBS = [name for name in vars(ExpectedResults) if not name.startswith("_")]
