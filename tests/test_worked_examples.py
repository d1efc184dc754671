"""Small test cases with expected results calculated by hand, independently of the reference SQL."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from basketline import schemas
from basketline.queries import alternatives, headline, products, steps
from tests.support import create_arrow_table, assert_same_rows, day

MAY, JUNE, JULY = (day(f"2025-0{month}-01") for month in (5, 6, 7))


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a query runner that takes only the relevant input columns and defaults the rest."""

    def run_query(query, prices=(), weights=(), yearly_weights=(), feed=(), packs=()):
        tables = {
            "commodity_prices": create_arrow_table(
                schemas.PRICES,
                [
                    (p, c, "".join(name), price, day(date))
                    for p, c, date, price, *name in prices
                ],
            ),
            "categories": create_arrow_table(
                schemas.CATEGORIES, [(c, "3", w) for c, w in weights]
            ),
            "basket_weights": create_arrow_table(
                schemas.YEARLY_WEIGHTS, yearly_weights
            ),
            "raw_prices": create_arrow_table(
                schemas.FEED,
                [
                    (
                        line_id,
                        p,
                        "A",
                        None,
                        str(price),
                        date,
                        shop,
                        datetime.fromisoformat(received),
                    )
                    for line_id, (p, date, price, shop, received) in enumerate(feed)
                ],
            ),
            "products": create_arrow_table(
                schemas.PRODUCTS, [(p, "A", "", "", *s) for p, *s in packs]
            ),
        }
        folder = tmp_path_factory.mktemp("example")
        for name, arrow_table in tables.items():
            pq.write_table(arrow_table, folder / f"{name}.parquet")
        return query(spark, str(folder)).collect()

    return run_query


def test_late_price_revises_base_and_earlier_periods(run):
    feed = [
        ("p", "2025-06-10", 10, "s", "2025-06-11"),
        ("p", "2025-06-20", 20, "s", "2025-07-05"),
        ("p", "2025-07-01", 30, "s", "2025-07-05"),
    ]
    expected = [
        (JUNE, JUNE, 100.0, 100.0),
        (JULY, JUNE, 75.0, 100.0),
        (JULY, JULY, 150.0, 200.0),
    ]
    assert_same_rows(
        run(alternatives.cpi_vintages, weights=[("A", 1.0)], feed=feed), expected
    )


def test_price_is_carried_forward_for_thirty_days(run):
    prices = [("p", "A", "2025-06-01", 10.0), ("q", "A", "2025-06-02", 30.0)]
    rows = sorted(run(alternatives.cpi_carry_forward, prices, [("A", 1.0)]))
    # Both products have a price for 31 days, so the base price is 20.
    expected = [
        (JUNE, 50.0, 100.0, 1, 0),
        (day("2025-06-02"), 100.0, 200.0, 1, 1),
        (JULY, 100.0, 200.0, 0, 2),
        (day("2025-07-02"), 150.0, 300.0, 0, 1),
    ]
    assert len(rows) == 32
    assert_same_rows(rows[:2] + rows[-2:], expected)


def test_core_measures_partially_trim_boundary_category_weights(run):
    new_prices = {"A": 9.0, "B": 11.0, "C": 20.0}
    prices = [("p", c, "2025-06-01", 10.0) for c in new_prices]
    prices += [("p", c, "2026-06-01", price) for c, price in new_prices.items()]
    rows = run(headline.cpi_core_measures, prices, [("A", 2.0), ("B", 5.0), ("C", 3.0)])
    # Trimming to cumulative weights 0.1-0.9 leaves weight 0.1 on 90, 0.5 on 110 and 0.2 on 200.
    assert_same_rows(rows, [(day("2026-06-01"), 3, 110.0, 130.0, 0.8)])


def test_reweighted_index_is_chain_linked_in_december(run):
    series = {"A": (10.0, 20.0, 20.0), "B": (10.0, 10.0, 30.0)}
    dates = "2025-05-20", "2025-12-20", "2026-01-20"
    prices = [
        ("p", c, date, price) for c in series for date, price in zip(dates, series[c])
    ]
    weights = [("A", 2025, 1.0), ("B", 2025, 1.0), ("A", 2026, 3.0), ("B", 2026, 1.0)]
    expected = [
        (MAY, MAY, 2, 100.0, 100.0),
        (day("2025-12-01"), MAY, 2, 150.0, 150.0),
        (day("2026-01-01"), day("2025-12-01"), 2, 150.0, 225.0),
    ]
    assert_same_rows(
        run(alternatives.cpi_reweighted_chain, prices, yearly_weights=weights), expected
    )


def test_missing_category_contribution_drops_to_zero(run):
    prices = [("p", "A", "2025-06-01", 10.0), ("p", "A", "2025-07-01", 30.0)]
    prices.append(("q", "B", "2025-06-01", 7.0))
    expected = [
        (JUNE, "A", 0.25, 12.5, None),
        (JUNE, "B", 0.75, 75.0, None),
        (JULY, "A", 1.0, 150.0, 137.5),
        (JULY, "B", 0.0, 0.0, -75.0),
    ]
    assert_same_rows(
        run(headline.cpi_contributions, prices, [("A", 1.0), ("B", 3.0)]), expected
    )


def test_seasonal_adjustment_removes_recurring_december_spike(run):
    months = [(year, month) for year in (2026, 2027) for month in range(1, 13)]
    prices = [("p", "A", f"{y}-{m:02}-10", 13.0 if m == 12 else 1.0) for y, m in months]
    rows = sorted(run(headline.seasonal_factors, prices))
    assert [row.trend for row in rows] == [None] * 6 + [pytest.approx(2)] * 12 + [
        None
    ] * 6
    assert [row.seasonal_factor for row in rows] == pytest.approx(
        ([0.5] * 11 + [6.5]) * 2
    )
    assert [row.adjusted_price for row in rows] == pytest.approx([2] * 24)


def test_price_spells_span_date_gaps_and_restart_when_price_reverts(run):
    daily_prices = [(1, 5.0), (1, 9.0), (4, 5.0), (5, 4.0), (9, 5.0)]
    june_1, june_4, june_5, june_9 = (day(f"2025-06-0{n}") for n in (1, 4, 5, 9))
    expected = [
        ("p", june_1, june_4, 2, 5.0, None, june_5),
        ("p", june_5, june_5, 1, 4.0, 5.0, june_9),
        ("p", june_9, june_9, 1, 5.0, 4.0, None),
    ]
    prices = [("p", "A", f"2025-06-0{n}", price) for n, price in daily_prices]
    assert_same_rows(run(products.price_spells, prices), expected)


def test_index_formulas_when_spending_shifts_to_cheaper_category(run):
    prices = [("p", c, "2025-06-01", 10.0) for c in "AB"]
    prices += [("p", "A", "2026-06-01", 40.0), ("p", "B", "2026-06-01", 10.0)]
    weights = [("A", 2025, 2.0), ("B", 2025, 1.0), ("A", 2026, 1.0), ("B", 2026, 2.0)]
    expected = day("2026-06-01"), 2, 300.0, 400 / 3, 200.0, 200.0
    assert_same_rows(
        run(alternatives.cpi_superlative, prices, yearly_weights=weights), [expected]
    )


def test_later_months_do_not_revise_rolling_geks_index(run):
    series = {"p": (10.0, 40.0, 10.0), "q": (10.0, 10.0, None), "r": (None, 10.0, 80.0)}
    prices = [
        (product, "A", f"2025-0{month}-01", price)
        for product, monthly_prices in series.items()
        for month, price in zip((6, 7, 8), monthly_prices)
    ]

    def get_july_index(query, rows):
        return next(row.geks_index for row in run(query, rows) if row.month == JULY)

    published = get_july_index(
        alternatives.geks_rolling_index, [row for row in prices if row[2] < "2025-08"]
    )
    assert published == pytest.approx(200)
    assert get_july_index(alternatives.geks_rolling_index, prices) == pytest.approx(
        published
    )
    assert get_july_index(alternatives.geks_index, prices) != pytest.approx(published)


def test_shop_price_levels_exclude_single_shop_products(run):
    offers = [
        ("p", 40, "dear"),
        ("p", 10, "cheap"),
        ("q", 5, "dear"),
        ("q", 5, "cheap"),
    ]
    feed = [
        (p, "2025-06-02", *rest, "2025-06-03")
        for p, *rest in [*offers, ("own", 900, "cheap")]
    ]
    expected = [("dear", JUNE, 2, 200.0), ("cheap", JUNE, 2, 50.0)]
    assert_same_rows(run(products.shop_price_levels, feed=feed), expected)


def test_smaller_pack_size_increases_unit_price(run):
    prices = [
        ("p", "A", "2025-06-01", 10.0, "tea 0.5 kg"),
        ("p", "A", "2025-07-01", 10.0, "tea 400g"),
        ("listed twice", "B", "2025-06-01", 6.0, "eggs"),
        ("unsized", "B", "2025-06-01", 6.0, "2 large eggs"),
    ]
    packs = [
        ("p", 400.0, "g"),
        ("listed twice", 10.0, "pc"),
        ("listed twice", 14.0, "pc"),
    ]
    expected = [
        ("A", JUNE, "g", 1, 0.02),
        ("A", JULY, "g", 1, 0.025),
        ("B", JUNE, "pc", 1, 0.5),
    ]
    assert_same_rows(run(products.category_unit_prices, prices, packs=packs), expected)


def test_mean_price_change_decomposes_into_four_effects(run):
    june_prices = [("p", 10.0), ("q", 30.0), ("gone", 80.0)]
    july_prices = [("p", 20.0)] * 3 + [("q", 40.0), (None, 150.0)]
    prices = [(p, "A", "2025-06-01", price) for p, price in june_prices]
    prices += [(p, "A", "2025-07-01", price) for p, price in july_prices]
    # The four effects are the ratios between five successive means: 40, 20, 30, 25 and 50.
    expected = "A", JULY, 2, 125.0, 50.0, 150.0, 250 / 3, 200.0
    assert_same_rows(run(products.price_mix_decomposition, prices), [expected])


def test_replacement_is_most_similar_available_product_in_same_category(run):
    def build_rows(product, category, start_date, name):
        return [
            (product, category, date, 1.0, name) for date in (start_date, "2028-05-15")
        ]

    prices = [
        ("gone", "A", "2026-01-01", 1.0, " ABCD "),
        ("alone", "A", "2028-02-15", 1.0, "x"),
    ]
    prices += build_rows("best", "A", "2026-01-31", "abce") + build_rows(
        "weaker", "A", "2026-01-01", "abcef"
    )
    prices += build_rows("too new", "A", "2026-02-01", "abcd") + build_rows(
        "other", "B", "2026-01-01", "abcd"
    )
    expected = [
        ("gone", "A", day("2026-01-01"), "best", 0.5),
        ("alone", "A", day("2028-02-15"), None, None),
    ]
    assert_same_rows(run(products.product_replacements, prices), expected)


def test_periods_are_sorted_in_ascending_order(spark, sample_folder):
    periods = [
        row.time_period for row in steps.sort_by_period(spark, sample_folder).collect()
    ]
    assert len(set(periods)) > 1_000 and periods == sorted(periods)
