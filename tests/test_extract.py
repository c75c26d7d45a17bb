import csv
import gzip
from pathlib import Path

import pytest

from reelmart.plans.extract import Delivery, extract_cpi_with_fallback, extract
from reelmart.plans.ingest import ingest_lines, make_quarantine_table, make_typed_table
from reelmart.queries.extract import extract_cpi_series, parse_cpi_payloads
from reelmart.queries.streams import stream_cpi_upserts
from reelmart.schemas import CPI_FILES, MOVIE_FILES, RATING_FILES, RAW_FEED
from reelmart.sources.csv_files import InvalidHeaderError, CsvFolder
from reelmart.sources.tables import ParquetFolder
from tests.deliveries import make_delivery, movie, vote
from tests.support import make_df, collect_sorted_rows, write_tables


def read_records(csv_dir: Path) -> list[dict[str, str]]:
    records = []
    for path in sorted(csv_dir.glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def test_extract_writes_standard_csv_and_overwrites_on_rerun(spark, tmp_path):
    title = ' Say "é",\nthen \\ '
    delivery = make_delivery(
        spark,
        [movie(1, title=title)],
        [vote(2**62, None), vote(None, None, user_id=None)],
    )
    for _ in range(2):
        extract(delivery, str(tmp_path))

    (movie_record,) = read_records(tmp_path / "movies_metadata.csv")
    assert list(movie_record) == MOVIE_FILES.columns
    assert movie_record["title"] == title
    votes = [list(record.values()) for record in read_records(tmp_path / "ratings.csv")]
    assert votes == [[str(2**62), "1", ""], ["", "", ""]]
    assert collect_sorted_rows(CsvFolder(spark, str(tmp_path)).read(CPI_FILES)) == [
        ("2001-02", 100.0),
        ("2001-03", 101.0),
    ]


def test_csv_reader_handles_crlf_and_invalid_numbers(spark, tmp_path):
    # The last line is intentionally malformed.
    (tmp_path / "ratings.csv").write_bytes(
        b"movie_id,user_id,rating\r\n1,2,3.5\r\n4,five,2\r\n"
    )
    assert collect_sorted_rows(CsvFolder(spark, str(tmp_path)).read(RATING_FILES)) == [
        (1, 2, 3.5),
        (4, None, 2.0),
    ]


def test_csv_reader_resolves_columns_from_each_file_header(spark, tmp_path):
    csv_dir = tmp_path / "ratings.csv"
    csv_dir.mkdir()
    (csv_dir / "swapped [1].csv").write_text("user_id,movie_id,rating\n1,2,3.5\n")
    (csv_dir / "noted.csv").write_text(
        '\ufeff"a, note",Rating,movie_id,,user_id\nfine,4,5,,6\n', encoding="utf-8"
    )
    (csv_dir / "packed.csv.gz").write_bytes(
        gzip.compress(b"rating,user_id,movie_id\n1,8,7\n")
    )
    (csv_dir / "empty.csv").touch()
    assert collect_sorted_rows(CsvFolder(spark, str(tmp_path)).read(RATING_FILES)) == [
        (2, 1, 3.5),
        (5, 6, 4.0),
        (7, 8, 1.0),
    ]


@pytest.mark.parametrize(
    "header", ["movie_id,rating", "movie_id,user_id,rating,user_id"]
)
def test_csv_reader_rejects_missing_or_duplicate_required_column(
    spark, tmp_path, header
):
    (tmp_path / "ratings.csv").write_text(f"{header}\n1,2\n")
    with pytest.raises(InvalidHeaderError, match="ratings.csv .* user_id"):
        CsvFolder(spark, str(tmp_path)).read(RATING_FILES)


def test_missing_sources_fall_back_to_synthetic_data(spark, tmp_path):
    extract(
        Delivery.with_stand_ins(
            ParquetFolder(spark, str(tmp_path / "gone")), stand_in_count=50
        ),
        str(tmp_path),
    )
    delivery = Delivery.from_raw_zone(spark, str(tmp_path))
    assert collect_sorted_rows(delivery.movies.select("movie_id")) == [
        (movie_id,) for movie_id in range(1, 51)
    ]
    assert delivery.ratings.select("movie_id").distinct().count() == 50
    assert delivery.cpi.count() == 288


def test_empty_sources_do_not_fall_back_to_synthetic_data(spark, empty_tables):
    delivery = Delivery.with_stand_ins(ParquetFolder(spark, empty_tables))
    assert (
        delivery.movies.isEmpty()
        and delivery.ratings.isEmpty()
        and delivery.cpi.isEmpty()
    )


def test_malformed_latest_cpi_response_uses_fallback_instead_of_older_response(
    spark, tmp_path
):
    # Both responses are synthetic, and the newer one is intentionally truncated.
    payload = '{"observations":[{"date":"2001-01-01","value":"1.5"}]}'
    feed = [
        (2, "cpi", "a.json", "2024-04-02 00:00:00", payload),
        (1, "cpi", "b.json", "2024-04-03 00:00:00", payload[:-1]),
    ]
    cpi_df, source = extract_cpi_with_fallback(
        ParquetFolder(spark, write_tables(tmp_path, raw_feed=feed))
    )
    months = collect_sorted_rows(cpi_df)
    assert (source, months[0], months[-1]) == (
        "fallback",
        ("2000-01", 169.304),
        ("2023-12", 308.789),
    )


def test_cpi_parsing_handles_duplicate_json_keys_and_high_precision_numbers(
    spark, tmp_path
):
    # The response is synthetic. Only its first three elements are valid observations.
    elements = [
        '{"date":"2001-01-01","note":1,"note":2,"value":"1.5"}',
        '{"value":1.' + "3" * 40 + ',"date":"2001-02-01"}',
        '{"date":"2001-03\\"#","value":0.00001}',
        '{"date":"2001-04-01","value":1e3}',
        '{"date":20010501,"value":"1"}',
        '{"date":"2001-06-01","value":"#1"}',
        '{"date":"2001-07-01","value":[1]}',
        '"{\\"date\\":\\"2001-08-01\\",\\"value\\":1}"',
        '[{"date":"2001-09-01","value":1}]',
    ]
    feed = [
        (
            7,
            "cpi",
            "a.json",
            "2024-04-02 00:00:00",
            '{"a":1,"a":2,"observations":[' + ",".join(elements) + "]}",
        )
    ]
    tables_dir = write_tables(tmp_path, raw_feed=feed)
    expected = [("2001-01", 1.5), ("2001-02", 4 / 3), ("2001-03", 0.00001)]
    for query in (parse_cpi_payloads, extract_cpi_series, stream_cpi_upserts):
        assert (
            collect_sorted_rows(
                query(spark, tables_dir).select("year_month", "cpi_value")
            )
            == expected
        )


def test_malformed_lines_are_quarantined_with_source_metadata(spark, tmp_path):
    # The lines are synthetic, and the last is intentionally malformed.
    lines = ["movie_id,user_id,rating", '"1",two,3.5', '1,"2,3']
    feed = [
        (i, "ratings", "a.csv", "2024-04-02 00:00:00", line)
        for i, line in enumerate(lines)
    ]
    ingest_lines(make_df(spark, RAW_FEED, feed), RATING_FILES, str(tmp_path))

    output = ParquetFolder(spark, str(tmp_path))
    assert collect_sorted_rows(output.read(make_typed_table(RATING_FILES))) == [
        (1, 1, None, 3.5)
    ]
    assert collect_sorted_rows(output.read(make_quarantine_table(RATING_FILES))) == [
        (2, "a.csv", '1,"2,3')
    ]
