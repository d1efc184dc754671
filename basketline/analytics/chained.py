"""Chain-linked price indexes, with monthly links or annual reweighting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    make_date,
    month,
    product,
    sqrt,
    when,
)

from basketline.config import DEFAULT_CONFIG, REPORT_WINDOW, DateWindow, IndexConfig
from basketline.functions.numeric import geometric_mean, percent_of, weighted_mean
from basketline.functions.periods import previous_month_value, months_in
from basketline.operators.index import leaf_weights, get_positive_weights
from basketline.operators.observations import (
    CATEGORY_KEY,
    ITEM_KEY,
    fill_missing_months,
    compute_monthly_means,
    compute_yoy_ratios,
)


def compute_matched_links(
    prices: DataFrame, window: DateWindow = REPORT_WINDOW
) -> DataFrame:
    """Compute each category's month-on-month price change from items priced in both months.

    `jevons` is the geometric and `carli` the arithmetic mean of the item price ratios; `dutot` is
    the ratio of their mean prices. Each item counts once, regardless of its row count.
    """
    ratio = col("price") / col("previous")
    return (
        compute_monthly_means(prices, ITEM_KEY, window)
        .withColumn("previous", previous_month_value("price", ITEM_KEY))
        .dropna(subset="previous")
        .groupBy("category_id", "month")
        .agg(
            count("*").alias("matched_items"),
            (100 * geometric_mean(ratio)).alias("jevons"),
            (100 * avg(ratio)).alias("carli"),
            percent_of(F.sum("price"), F.sum("previous")).alias("dutot"),
        )
    )


def compute_chained_jevons_index(
    prices: DataFrame, categories: DataFrame, config: IndexConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Chain Jevons links into a headline index that is unaffected by assortment changes.

    Each category starts at 100, and its level is carried forward through months without a link.
    """
    links = compute_matched_links(prices, config.report).drop("carli", "dutot")
    link_factor = coalesce(col("jevons") / 100, lit(1))
    level = 100 * product(link_factor).over(
        Window.partitionBy("category_id").orderBy("month")
    )
    chained = (
        fill_missing_months(links, CATEGORY_KEY, config.report)
        .withColumn("level", level)
        .join(
            get_positive_weights(leaf_weights(categories, config.level)), "category_id"
        )
        .groupBy("month")
        .agg(
            weighted_mean(col("level"), col("weight")).alias("chained_index"),
            count("jevons").alias("linked_categories"),
            F.sum("matched_items").alias("matched_items"),
        )
    )
    calendar = prices.sparkSession.tvf.explode(months_in(config.report)).toDF("month")
    return calendar.join(chained, "month", "left").fillna(
        0, ["linked_categories", "matched_items"]
    )


def compute_reweighted_index(
    prices: DataFrame, yearly_weights: DataFrame, window: DateWindow = REPORT_WINDOW
) -> DataFrame:
    """Compute a monthly index that is reweighted annually and chain-linked at December.

    `link_index` compares a month with its `link_month`: the previous December, or the window's
    first month in the first year. `chained_index` is null after a December that has no link.
    """
    year = F.year("month")
    link_month = greatest(make_date(year - 1, lit(12), lit(1)), lit(window.first_month))
    is_december = month("month") == 12

    year_window = Window.partitionBy("category_id").orderBy(year)
    first_price = F.max(when(col("month") == window.first_month, col("price")))
    december_price = F.max(when(is_december, col("price")))
    link_price = coalesce(
        december_price.over(year_window.rangeBetween(-1, -1)),
        first_price.over(year_window.rangeBetween(0, 0)),
    )
    weights = get_positive_weights(yearly_weights, ["weight_year"])
    links = (
        compute_monthly_means(prices, CATEGORY_KEY, window)
        .withColumns({"relative": percent_of("price", link_price), "weight_year": year})
        .join(weights, ["category_id", "weight_year"], "left")
        .groupBy("month", link_month.alias("link_month"))
        .agg(
            count(col("relative") * col("weight")).alias("category_count"),
            weighted_mean(col("relative"), col("weight")).alias("link_index"),
        )
    )

    prior_years_window = Window.orderBy(year).rangeBetween(
        Window.unboundedPreceding, -1
    )
    december_link = when(is_december, col("link_index") / 100)
    has_all_links = (
        count(december_link).over(prior_years_window) == year - window.start.year
    )
    chain_factor = coalesce(product(december_link).over(prior_years_window), lit(1))
    return links.withColumn(
        "chained_index", when(has_all_links, col("link_index") * chain_factor)
    )


def compute_superlative_rates(
    prices: DataFrame, yearly_weights: DataFrame, window: DateWindow = REPORT_WINDOW
) -> DataFrame:
    """Compute monthly year-on-year rates under both years' weights to show substitution bias.

    `laspeyres` uses the previous year's weights and `paasche` the current year's; `fisher` and
    `tornqvist` use both symmetrically. A category needs a price and a weight in both years.
    """
    join_keys = ["category_id", "weight_year"]
    current_weights = get_positive_weights(yearly_weights, ["weight_year"])
    prior_weights = current_weights.withColumn("weight_year", col("weight_year") + 1)
    ratio = col("ratio")
    weight = col("weight")
    old_weight = col("old_weight")
    laspeyres = weighted_mean(ratio, old_weight)
    paasche = 1 / weighted_mean(1 / ratio, weight)
    mean_log = (
        weighted_mean(log(ratio), old_weight) + weighted_mean(log(ratio), weight)
    ) / 2
    return (
        compute_yoy_ratios(prices, window)
        .withColumn("weight_year", F.year("month"))
        .join(current_weights, join_keys)
        .join(prior_weights.withColumnRenamed("weight", "old_weight"), join_keys)
        .groupBy("month")
        .agg(
            count("*").alias("category_count"),
            laspeyres.alias("laspeyres"),
            paasche.alias("paasche"),
            sqrt(laspeyres * paasche).alias("fisher"),
            exp(mean_log).alias("tornqvist"),
        )
    )
