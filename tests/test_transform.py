from reelmart.plans.extract import extract
from reelmart.plans.transform import ProcessedData, transform_files
from reelmart.queries import transform, transform_sql
from tests.deliveries import CPI, make_delivery, movie, vote
from tests.support import assert_matches_sql, collect_sorted_rows


def test_movie_facts_from_csv_match_reference_sql(spark, tables_dir):
    movie_facts_df = transform.transform_raw_files(spark, tables_dir)
    assert_matches_sql(
        movie_facts_df.drop("rating_cluster"),
        tables_dir,
        transform_sql.UNTIERED_MOVIE_FACTS,
    )
    for row in movie_facts_df.collect():
        assert row.rating_cluster in (
            [None] if None in (row.avg_rating, row.popularity) else [0, 1, 2]
        )


def test_rerun_overwrites_all_datasets_and_returns_row_counts(spark, tmp_path):
    raw_dir = str(tmp_path / "raw")
    processed_dir = str(tmp_path / "processed")
    extract(
        make_delivery(spark, [movie(1), movie(2), movie(3)], cpi=[("1999-01", 1.0)]),
        raw_dir,
    )
    assert transform_files(spark, raw_dir, processed_dir) == {
        "movie_facts": 3,
        "movie_genres": 3,
        "cpi": 1,
    }

    extract(
        make_delivery(spark, [movie(4, genres="Noir|Farce")], [vote(4, 3.0)]), raw_dir
    )
    assert transform_files(spark, raw_dir, processed_dir) == {
        "movie_facts": 1,
        "movie_genres": 2,
        "cpi": 2,
    }
    processed = ProcessedData.read(spark, processed_dir)
    assert collect_sorted_rows(
        processed.movie_facts.select("movie_id", "rating_cluster")
    ) == [(4, 0)]
    assert collect_sorted_rows(processed.movie_genres) == [(4, "Farce"), (4, "Noir")]
    assert collect_sorted_rows(processed.cpi) == CPI
