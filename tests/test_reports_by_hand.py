"""Test reports on small synthetic tables against hand-computed results, covering tie-breaking and null handling."""

from decimal import Decimal

import pytest

from reelmart.queries import analytics, models, quality, transform
from tests.deliveries import CPI, fact, movie, make_stored_movie, vote
from tests.support import assert_same_rows, write_tables

GENRES = [(1, "Drama"), (2, "Noir")]
# Keyed by year and month: 2001-02, 2001-03, 2002-07 and 2004-01.
MONTHS = [
    (
        year % 100 * 100 + month,
        f"{year}-{month:02}-01",
        year,
        month,
        (month + 2) // 3,
        f"{year}-{month:02}",
    )
    for year, month in [(2001, 2), (2001, 3), (2002, 7), (2004, 1)]
]


def make_load_metadata(day: int, batch_id: str) -> dict[str, str]:
    return {"loaded_at": f"2024-01-{day:02} 00:00:00", "load_batch_id": batch_id}


def make_numbered_facts(columns: str, *rows: tuple) -> list[dict]:
    """Build one fact per row of values, with sequential fact and movie keys starting at 1."""
    return [
        fact(key, key, **dict(zip(columns.split(), row, strict=True)))
        for key, row in enumerate(rows, 1)
    ]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, facts=(), **tables):
        return query(
            spark, write_tables(tmp_path, fact_movie_performance=facts, **tables)
        ).collect()

    return run_query


def test_genre_revenue_trend(run):
    facts = make_numbered_facts(
        "date_key revenue_usd",
        (102, 100),
        (103, 300),
        (207, 150),
        (401, 0),
        (999, 7),
        (102, 9),
    )
    facts.append(fact(7, 6, date_key=102))
    bridge = [(1, 1), (3, 1), (3, 2), (4, 1), (5, 1), (6, 1)]
    assert_same_rows(
        run(
            analytics.genre_revenue_trend,
            facts,
            dim_date=MONTHS,
            dim_genre=GENRES,
            dim_movie_genre=bridge,
        ),
        [
            ("Drama", 2001, 1, 100, 0.25, None),
            ("Drama", 2002, 1, 150, 1.0, 50.0),
            ("Drama", 2004, 1, 0, None, None),
            ("Noir", 2002, 1, 150, 1.0, None),
        ],
    )


def test_genre_revenue_fractional(run):
    facts = make_numbered_facts("revenue_usd", (90,), (10,), (7,), (None,))
    bridge = [(1, 1), (1, 2), (1, 99), (2, 1), (3, 99), (4, 2)]
    assert_same_rows(
        run(
            analytics.genre_revenue_fractional,
            facts,
            dim_genre=GENRES,
            dim_movie_genre=bridge,
        ),
        [
            ("Drama", 2, 1.5, 55.0, 100),
            ("Noir", 1, 0.5, 45.0, 90),
            ("(none)", 1, 1.0, 7.0, 7),
        ],
    )


def test_genre_revenue_newest_batch(run):
    facts = [
        fact(9, 1, revenue_usd=500, **make_load_metadata(1, "z")),
        fact(1, 1, revenue_usd=10, avg_rating=4, **make_load_metadata(2, "a")),
        fact(2, 2, revenue_usd=30, **make_load_metadata(2, "a")),
        fact(3, 3, avg_rating=1, **make_load_metadata(2, "a")),
    ]
    rows = run(
        analytics.genre_revenue_newest_batch,
        facts,
        dim_genre=GENRES,
        dim_movie_genre=[(1, 1), (2, 1), (3, 1)],
    )
    assert_same_rows(rows, [("Drama", 2, 40, 20.0, 4.0)])


def test_real_revenue(run):
    cpi_rows = [
        (1, "2001-02", 100, None),
        (2, "2001-03", 150, None),
        (3, "2001-04", 0, None),
    ]
    values = [
        (1, 100, "0.01"),
        (2, 150, None),
        (1, "-0.03", 2),
        (3, 5, 5),
        (None, 5, 5),
        (1, None, 5),
    ]
    assert_same_rows(
        run(
            analytics.real_revenue,
            make_numbered_facts("cpi_key revenue_usd budget_usd", *values),
            dim_cpi=cpi_rows,
        ),
        [
            (1, "2001-02", 100, 150, Decimal("0.02"), 1),
            (2, "2001-03", 150, 150, None, 1),
            (3, "2001-02", Decimal("-0.03"), Decimal("-0.05"), 3, 3),
        ],
    )


def test_cpi_boxoffice_correlation(run):
    cpi_rows = [
        (1, "2001-01", 1, None),
        (2, "2001-02", 2, 5),
        (3, "2001-03", 3, 7),
        (4, "2001-04", 4, 9),
    ]
    facts = make_numbered_facts(
        "cpi_key revenue_usd", (1, 10), (2, 10), (2, 20), (3, 20), (4, None)
    )
    bridge = [(1, 1), (2, 1), (4, 2)]
    assert_same_rows(
        run(
            analytics.cpi_boxoffice_correlation,
            facts,
            dim_cpi=cpi_rows,
            dim_genre=GENRES,
            dim_movie_genre=bridge,
        ),
        [
            ("all", "all", 3, 0.5, -1.0),
            ("genre", "Drama", 2, None, None),
            ("genre", "Noir", 1, None, None),
        ],
    )


def test_boxoffice_calendar_totals(run):
    values = [
        (102, 10, None, 2, 1),
        (103, None, 5, 4, 3),
        (207, 1, None, 5, 0),
        (None, 9, 9, 1, 9),
    ]
    facts = make_numbered_facts(
        "date_key revenue_usd budget_usd avg_rating rating_count", *values
    )
    assert_same_rows(
        run(analytics.boxoffice_calendar_totals, facts, dim_date=MONTHS),
        [
            ("month", "2001-02", 1, 10, None, 2.0),
            ("month", "2001-03", 1, None, 5, 4.0),
            ("month", "2002-07", 1, 1, None, None),
            ("quarter", "2001-Q1", 2, 10, 5, 3.5),
            ("quarter", "2002-Q3", 1, 1, None, None),
            ("year", "2001", 2, 10, 5, 3.5),
            ("year", "2002", 1, 1, None, None),
            ("all", "all", 3, 11, 5, 3.5),
        ],
    )


def test_roi_by_genre_and_budget(run):
    values = [
        (100, 400),
        (300, 300),
        (10**6, 5 * 10**5),
        (10**7, 3 * 10**7),
        (0, 5),
        (5, None),
    ]
    facts = make_numbered_facts("budget_usd revenue_usd", *values)
    bridge = [(key, 1) for key in range(1, 7)]
    assert_same_rows(
        run(
            analytics.roi_by_genre_and_budget,
            facts,
            dim_genre=GENRES,
            dim_movie_genre=bridge,
        ),
        [
            ("Drama", "low", 2, 1, 0.75, 1.5),
            ("Drama", "mid", 1, 0, -0.5, -0.5),
            ("Drama", "high", 1, 1, 2.0, 2.0),
        ],
    )


def test_top_movies_per_genre(run):
    values = [
        (2, 5, None),
        (2, 5, 1),
        (2, "5.001", 9),
        (1, 5, 9),
        *[(2, 0, 3)] * 9,
        (2, 5, 99),
    ]
    rows = run(
        analytics.top_movies_per_genre,
        make_numbered_facts("rating_cluster avg_rating rating_count", *values),
        dim_movie=[make_stored_movie(key, key, title=None) for key in range(1, 14)],
        dim_genre=GENRES,
        dim_movie_genre=[(key, 1) for key in range(1, 15)],
    )
    tied_rows = [("Drama", rank, rank + 2, None, 0, 3) for rank in range(3, 11)]
    assert_same_rows(
        rows, [("Drama", 1, 2, None, 5, 1), ("Drama", 2, 1, None, 5, None), *tied_rows]
    )


def test_cluster_profile(run):
    values = [
        (2, 4, 10, 5),
        (2, None, 20, 6),
        (3, None, None, None),
        (None, 1, 1, None),
        (0, 1, 1, 1),
    ]
    rows = run(
        analytics.cluster_profile,
        make_numbered_facts(
            "rating_cluster avg_rating rating_count revenue_usd", *values
        ),
        dim_movie=[
            make_stored_movie(1, 1, popularity_score=8),
            *(make_stored_movie(key, key) for key in (2, 3, 4)),
        ],
        dim_genre=[(1, "drama"), (2, "Noir")],
        dim_movie_genre=[(1, 1), (1, 2)],
    )
    assert_same_rows(
        rows,
        [
            ("Top-rated", 2, 4.0, 15.0, 8.0, 11, "Noir"),
            ("Unclassified", 2, 1.0, 1.0, *[None] * 3),
        ],
    )


def test_cluster_migration(run):
    facts = [
        *(
            fact(key, key, rating_cluster=0, **make_load_metadata(1, "a"))
            for key in (1, 2, 3)
        ),
        fact(4, 1, rating_cluster=2, **make_load_metadata(2, "b")),
        fact(5, 1, rating_cluster=0, **make_load_metadata(2, "b")),
        *(
            fact(5 + key, key, rating_cluster=tier, **make_load_metadata(3, "c"))
            for key, tier in ((1, 1), (2, None), (3, 7))
        ),
    ]
    assert_same_rows(
        run(analytics.cluster_migration, facts),
        [
            ("b", "Low-rated", "Low-rated", 1, 1.0),
            ("c", "Low-rated", "Mid-tier", 1, 1 / 3),
            ("c", "Low-rated", "Unclassified", 2, 2 / 3),
        ],
    )


# Three movies are eligible and only their rating varies: 0 and 1 in the low tier, 5 in the top tier (sample variance 7).
TIERS = {
    "facts": make_numbered_facts(
        "rating_cluster avg_rating rating_count",
        (0, 0, 1),
        (0, 1, 1),
        (2, 5, 1),
        (3, 2, 8),
        (1, 2, 8),
    ),
    "dim_movie": [
        *(make_stored_movie(key, key, popularity_score=1) for key in range(1, 5)),
        make_stored_movie(5, 5),
    ],
}


def test_cluster_silhouette(run):
    assert_same_rows(
        run(models.cluster_silhouette, **TIERS),
        [(0, 2, (24 / 25 + 15 / 16) / 2), (2, 1, 0.0)],
    )


def test_classify_new_movies(run):
    raw_movies = [movie(1), movie(10), movie(11), movie(12), movie(13, popularity=None)]
    votes = [vote(1, 5.0), vote(10, 2.75), vote(11, 4.0), vote(11, 4.0), vote(13, 4.0)]
    rows = run(
        models.classify_new_movies, raw_movies=raw_movies, raw_ratings=votes, **TIERS
    )
    assert_same_rows(rows, [(10, 0, 2.25**2 / 7), (11, 2, 1 / 7)])


def test_standardize_features(run):
    raw_movies = [movie(1), movie(2), movie(3), movie(4), movie(5, popularity=None)]
    votes = [
        *[vote(1, 1.0)] * 3,
        *[vote(2, 3.0)] * 2,
        vote(3, 5.0),
        vote(4, None),
        vote(5, 0.5),
    ]
    rows = run(models.standardize_features, raw_movies=raw_movies, raw_ratings=votes)
    assert_same_rows(
        rows, [(1, -1.0, 1.0, 0.0), (2, 0.0, 0.0, 0.0), (3, 1.0, -1.0, 0.0)]
    )


def test_rater_adjusted_ratings(run):
    # Each movie has its own rater, whose bias absorbs part of the deviation of 2 from the mean: offset = 2 / (2 + 5).
    votes = [
        vote(1, 5.0),
        vote(2, 1.0, user_id=2),
        vote(2, 0.0),
        vote(2, 4.0, user_id=None),
        vote(None, 4.0),
    ]
    rows = run(models.rater_adjusted_ratings, raw_ratings=votes)
    assert_same_rows(rows, [(1, 1, 5.0, 3 + 2 / 7), (2, 1, 1.0, 3 - 2 / 7)])


def test_latest_vote_ratings(run):
    first_user_votes = [
        vote(1, 5.0, rated_at=None),
        vote(1, 2.0),
        vote(1, 3.0),
        vote(1, 3.0),
    ]
    invalid_votes = [
        vote(1, float("nan"), rated_at="2025-01-01 00:00:00"),
        vote(2, 1.0, user_id=None),
    ]
    votes = [*first_user_votes, *invalid_votes, vote(1, 9.0, user_id=2, rated_at=None)]
    assert_same_rows(
        run(transform.latest_vote_ratings, raw_ratings=votes), [(1, 2, 6.0, 3)]
    )


def test_batch_drift(run):
    earlier = [
        fact(1, 1, revenue_usd=10),
        fact(2, 2, avg_rating=3),
        fact(3, 3, revenue_usd=7),
    ]
    later = [
        fact(4, 1, revenue_usd=99),
        fact(5, 1, revenue_usd=10),
        fact(6, 2, revenue_usd=0),
    ]
    later.append(fact(7, 4, revenue_usd=2))
    facts = [row | make_load_metadata(1, "z") for row in earlier] + [
        row | make_load_metadata(2, "a") for row in later
    ]
    assert_same_rows(run(quality.batch_drift, facts), [("a", "z", 1, 1, 1, 1, -5)])


def test_validation_history(run):
    entries = [
        ("a", 1, "FAIL"),
        ("a", 1, "FAIL"),
        ("b", 2, "FAIL"),
        ("B", 2, "WARN"),
        ("B", 2, "fail"),
    ]
    entries += [("a", 3, "FAIL"), ("a", 3, "PASS")]
    log = [
        (n, batch_id, f"2024-01-0{day}", "check", status, None)
        for n, (batch_id, day, status) in enumerate(entries)
    ]
    rows = run(quality.validation_history, etl_validation_log=log)
    assert_same_rows(
        [
            (batch_id, attempt, timestamp.day, *rest)
            for batch_id, attempt, timestamp, *rest in rows
        ],
        [
            ("a", 1, 1, 0, 0, 2, "FAILED", 1),
            ("B", 1, 2, 0, 1, 0, "PASSED", 0),
            ("b", 1, 2, 0, 0, 1, "FAILED", 1),
            ("a", 2, 3, 1, 0, 1, "FAILED", 2),
        ],
    )


def test_reconcile_delivery(run):
    unchanged = {
        "release_date": "2001-02-03",
        "budget_usd": 2000,
        "revenue_usd": 5000,
        "popularity_score": "1.5",
    }
    changed = unchanged | {
        "title": "movie 1",
        "original_language": "",
        "revenue_usd": None,
    }
    stored_movies = [
        make_stored_movie(7, 1, title="Movie 1", **unchanged),
        make_stored_movie(8, 1, **changed),
        make_stored_movie(9, 3),
    ]
    assert_same_rows(
        run(
            quality.reconcile_delivery,
            raw_movies=[movie(1, popularity=1.50004), movie(2)],
            dim_movie=stored_movies,
        ),
        [
            (1, 7, "same", None),
            (1, 8, "changed", "title,original_language,revenue_usd"),
            (2, None, "new", None),
            (3, 9, "missing", None),
        ],
    )


def test_oversized_values(run):
    raw_movies = [
        movie(
            1,
            budget=10**12 - 1,
            popularity=999_999.99994,
            original_language="😀" * 10,
            genres="x" * 50,
        ),
        movie(
            2,
            revenue=10**12,
            popularity=-999_999.99996,
            original_language="x" * 11,
            genres="a|" + "x" * 51,
        ),
    ]
    assert_same_rows(
        run(
            quality.oversized_values,
            raw_movies=raw_movies,
            raw_ratings=[vote(1, 9.9994), vote(2, 9.9996)],
        ),
        [
            (2, "revenue_usd", 1e12),
            (2, "roi", 499_999_999.0),
            (2, "popularity_score", 999_999.99996),
            (2, "avg_rating", 9.9996),
            (2, "original_language", 11.0),
            (2, "genre_name", 51.0),
        ],
    )


def test_transform_audit(run):
    raw_movies = [
        *[movie(None, title=None), movie(1, title="")],
        *[movie(2, release_date="2001-02-30", budget=1000, runtime=601, genres="a| |a")]
        * 3,
        movie(3, release_date="", revenue=None, runtime=600, genres=None),
    ]
    votes = [vote(None, 1.0), vote(1, 1.0), vote(1, 1.0), vote(2, None)]
    assert dict(
        run(
            quality.transform_audit,
            raw_movies=raw_movies,
            raw_ratings=votes,
            raw_cpi=CPI,
        )
    ) == {
        **{
            "movies_in": 6,
            "missing_id": 1,
            "missing_title": 1,
            "repeats_dropped": 2,
            "movies_out": 2,
        },
        **{
            "date_nulled": 1,
            "budget_nulled": 1,
            "revenue_nulled": 0,
            "runtime_nulled": 1,
        },
        **{"genre_rows_out": 2, "cpi_rows_out": 2, "ratings_unmatched": 3},
    }


def test_failing_rows(run):
    stored_movies = [
        make_stored_movie(1, 10, title=" "),
        make_stored_movie(2, 10, title=""),
    ]
    values = [(0, 5, None, None), (None, "-0.001", 1, None), (-1, None, 1, 1)]
    assert_same_rows(
        run(
            quality.failing_rows,
            make_numbered_facts("revenue_usd avg_rating date_key cpi_key", *values),
            dim_movie=stored_movies,
        ),
        [
            ("duplicate_movie_ids", 1, 1, 10, "FAIL"),
            ("duplicate_movie_ids", 2, 2, 10, "FAIL"),
            ("no_null_movie_titles", 2, 2, 10, "FAIL"),
            ("rating_within_bounds", 2, 2, 10, "FAIL"),
            ("cpi_coverage", 2, 2, 10, "WARN"),
            ("fact_referential_integrity", 3, 3, None, "FAIL"),
            ("revenue_non_negative", 3, 3, None, "FAIL"),
        ],
    )


def test_genre_name_variants(run):
    composed = "Com\N{LATIN SMALL LETTER E WITH ACUTE}die"
    decomposed = "Come\N{COMBINING ACUTE ACCENT}die"
    genre_lists = [
        "film noir|film noir",
        f"film noir|{composed}",
        f"Film  Noir|Film  Noir|{decomposed}",
        "Comedie|FilmNoir",
    ]
    rows = run(
        quality.genre_name_variants,
        raw_movies=[movie(n, genres=names) for n, names in enumerate(genre_lists)],
    )
    assert_same_rows(
        rows, [("Film  Noir", 1, "film noir", 2), (composed, 1, decomposed, 1)]
    )
