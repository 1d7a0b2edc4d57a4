"""Tests with hand-computed results that distinguish similar reports."""

from datetime import date

import pytest

from railhouse.analytics import coverage, growth, quality, ridership, words
from railhouse.modelling.constraints import foreign_key_violations
from railhouse.operators.rows import report_frame
from railhouse.sources.tables import read_star
from tests.support import assert_same_rows, make_star, get_physical_plan

JUNE_2019 = 201906
DATES = [
    *(
        (y, y, None, None, True, "Year", date(y, 1, 1), date(y, 12, 31))
        for y in range(2015, 2021)
    ),
    (JUNE_2019, 2019, 2, 6, False),
]
STATIONS = [
    {"station_id": 1, "station_name": "Twin", "has_night_tube": True},
    {"station_id": 2, "station_name": "Twin"},
    {"station_id": 3, "station_name": "Solo"},
    {"station_id": 4, "station_name": "Zed"},
]
LINES = [(1, "Red"), (2, "Blue"), (3, "Empty")]
LONG_AGO = date(2000, 1, 1)
CLOSED = date(2016, 12, 31)


def make_report_star(spark, facts=(), links=()):
    """Build a star schema from ridership facts and station-line links.

    Facts are ``(station, period, total)``; links are ``(station, line, interchange, from, to)``.
    """
    return make_star(
        spark,
        stations=STATIONS,
        lines=LINES,
        dates=DATES,
        ridership=[(fact_id, *fact) for fact_id, fact in enumerate(facts)],
        station_lines=[(link_id, *link) for link_id, link in enumerate(links)],
    )


def test_aggregation_of_duplicate_station_names_varies_by_report(spark):
    star = make_report_star(
        spark, [(1, 2019, 10), (2, 2019, 30), (1, 2017, 5), (2, 2017, 15)]
    )

    assert ridership.top_stations_in_year(star).collect() == [("Twin", 40)]
    assert ridership.top_fact_rows_in_year(star).collect() == [
        ("Twin", 30),
        ("Twin", 10),
    ]
    assert ridership.top_station_years(star, n=1).collect() == [
        ("Twin", 2019, 40, 20.0)
    ]
    assert growth.two_year_growth(star).collect() == [("Twin", 20, 40, 20, 100.0)]
    assert growth.two_year_peak_growth(star).collect() == [("Twin", 15, 30, 15, 100.0)]


def test_monthly_facts_are_included_only_in_all_period_reports(spark):
    star = make_report_star(spark, [(3, 2019, 100), (3, JUNE_2019, 7), (3, None, 1000)])

    assert ridership.top_stations_in_year(star).collect() == [("Solo", 107)]
    assert ridership.top_stations_all_time(star).collect() == [("Solo", 1107)]
    assert ridership.station_rank_by_year(star).collect() == [(2019, "Solo", 100, 1)]
    assert growth.network_yoy_growth(star).first().total_passengers == 107
    assert (
        growth.network_yoy_growth(star, annual_only=True).first().total_passengers
        == 100
    )


def test_top_n_breaks_ties_by_name_and_rank_keeps_ties(spark):
    star = make_report_star(spark, [(1, 2019, 5), (3, 2019, 5), (4, 2019, None)])

    assert ridership.top_stations_in_year(star, n=1).collect() == [("Solo", 5)]
    tied_rows = [(2019, "Solo", 5, 1), (2019, "Twin", 5, 1)]
    assert_same_rows(ridership.top_ranked_per_year(star, k=1), tied_rows)
    assert_same_rows(
        ridership.station_rank_by_year(star), [*tied_rows, (2019, "Zed", None, 3)]
    )


def test_growth_skips_missing_years_and_is_null_when_previous_is_zero(spark):
    star = make_report_star(spark, [(3, 2016, 0), (3, 2017, 20_000), (3, 2019, 20_201)])

    assert_same_rows(
        growth.station_yoy_growth(star).select("year", "prev_year", "growth_pct"),
        [(2016, None, None), (2017, 0, None), (2019, 20_000, 1.01)],
    )
    growth_df = growth.station_growth_since(star, 2017).select(
        "year", "prev_year_passengers", "growth"
    )
    assert_same_rows(growth_df, [(2017, None, None), (2019, 20_000, 201)])


@pytest.mark.parametrize(
    ("totals", "expected"),
    [
        ([1, 3], (2.0, 1.0, 50.0)),
        ([19_799, 20_201], (20_000.0, 201.0, 1.01)),
        ([10**15, 10**15 + 1], (10.0**15 + 1, 1.0, 0.0)),
    ],
)
def test_consistency_uses_population_stddev_and_exact_half_up_rounding(
    spark, totals, expected
):
    star = make_report_star(spark, [(3, 2019, total) for total in [*totals, None]])
    assert ridership.station_consistency(star, min_facts=3, min_mean=0).collect() == [
        ("Solo", *expected)
    ]


def test_line_stats_repeat_station_totals_and_shares_split_them(spark):
    links = [(3, 1, True, LONG_AGO, None), (3, 2, True, LONG_AGO, CLOSED)]
    star = make_report_star(
        spark, [(3, 2016, 100), (3, 2017, 100), (4, 2017, 9)], links
    )

    stats_df = ridership.annual_station_line_stats(star)
    full_totals = [
        (year, line, 100) for year in (2016, 2017) for line in ("Red", "Blue")
    ]
    assert_same_rows(
        stats_df["year", "line_name", "total_passengers"],
        [*full_totals, (2017, None, 9)],
    )
    assert_same_rows(
        ridership.line_ridership_shares(star).drop("station_count"),
        [
            (2016, "Red", 50.0),
            (2016, "Blue", 50.0),
            (2017, "Red", 100.0),
            (2017, None, 9.0),
        ],
    )


def test_handling_of_expired_and_duplicate_links_varies_by_report(spark):
    links = [(1, 1, True, LONG_AGO, CLOSED), (1, 1, True), (1, 1, None), (1, 99, True)]
    star = make_report_star(spark, links=links)

    assert coverage.night_coverage(star).collect() == [("Red", 1, 1, 3, 100.0, 300.0)]
    assert coverage.line_coverage(star).collect() == [("Red", None, 3, 1)]
    assert coverage.list_stations_by_line(star).collect() == [("Red", 1, "Twin, Twin")]
    assert coverage.list_lines_by_interchange(star).collect() == [
        ("Twin", 1, "Red, Red")
    ]
    assert coverage.major_interchanges(star, min_lines=2).collect() == [("Twin", 2)]
    assert coverage.interchange_hubs(star, min_lines=2).collect() == [
        (1, "Twin", 2, "Red")
    ]
    assert coverage.stations_on_line(star, "Red").count() == 3
    assert coverage.stations_served_by(star, "Red").count() == 1
    assert_same_rows(
        coverage.line_stats(star).drop("line_color"),
        [("Red", 1, 1, 1), ("Blue", 0, 0, 0), ("Empty", 0, 0, 0)],
    )


def test_null_station_id_is_orphan_but_not_foreign_key_violation(spark):
    star = make_report_star(
        spark, [(None, 2019, 1), (77, 2019, 1), (77, 2019, 1), (1, 2019, 1)]
    )

    assert (
        dict(quality.count_orphan_rows(star).collect())["fact_passenger_entry_exit"]
        == 3
    )
    assert (
        dict(foreign_key_violations(star).collect())[
            "fact_passenger_entry_exit.station_id"
        ]
        == 2
    )


def test_word_count_preserves_case_punctuation_and_empty_tokens(spark):
    text_df = report_frame(
        spark, [("a  A a,",), ("",), (None,), ("aa a",)], "text string"
    )
    counts_df = words.count_words(text_df)

    assert dict(counts_df.collect()) == {"a": 2, "": 2, "A": 1, "a,": 1, "aa": 1}
    assert words.summarize_corpus(counts_df, ["a"]).collect() == [("a", 4, 7, 5, "", 2)]


def test_top_n_prunes_columns_pushes_down_year_filter_and_avoids_global_sort(
    spark, sample_dir
):
    plan = get_physical_plan(
        ridership.top_stations_in_year(read_star(spark, sample_dir))
    )

    assert "struct<station_id:bigint,date_id:bigint,total_entry_exit:bigint>" in plan
    assert "EqualTo(year,2019)" in plan
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_top_ranked_per_year_applies_window_group_limit_before_shuffle(
    spark, sample_dir
):
    plan = get_physical_plan(
        ridership.top_ranked_per_year(read_star(spark, sample_dir))
    )
    assert any(
        "WindowGroupLimit" in node and "Partial" in node for node in plan.splitlines()
    )
