"""Hedonic regression for predicting a product's price from its features."""

import json
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_union,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    exp,
    explode,
    from_json,
    left,
    length,
    lit,
    log,
    lower,
    map_from_arrays,
    replace,
    struct,
    substring_index,
    when,
)

from basketline.config import REPORT_WINDOW, DateWindow
from basketline.functions.numeric import is_positive, single_value_or_null
from basketline.functions.text import tokenize_name, parse_pack_size, extract_pack_text
from basketline.models.holdout import TRAIN, build_train_test_split
from basketline.operators.lookup import LookupTable
from basketline.operators.observations import PRODUCT_KEY, filter_valid_prices
from basketline.schemas import PRODUCTS, to_ddl
from basketline.sources.batch_store import BatchStore
from basketline.sources.scratch import materialize

# Prior standard deviations, in log price, of each trait type's effect and of the residual.
# A smaller prior regularizes more strongly, so the trait needs more products to get an effect.
TRAIT_PRIOR_STDDEVS = {
    "category": 0.7,
    "family": 0.7,
    "unit": 3.0,
    "brand": 0.2,
    "word": 0.1,
}
RESIDUAL_STDDEV = 0.2

# Reserved keys in the effects table for the intercept and the log size coefficient.
_INTERCEPT, _SIZE = "=intercept", "=size"
_EFFECTS_SCHEMA = {"trait": "string", "effect": "double"}


@dataclass(frozen=True)
class HedonicModel:
    """A ridge regression of log price on log pack size, category, unit, brand and name tokens.

    The model is a DataFrame with one effect (coefficient) per trait (binary feature) seen in
    training, so it need not fit on one machine. Fitting is non-iterative, so the result does not
    depend on partitioning. Unseen traits have no effect.
    """

    effects: DataFrame

    @classmethod
    def fit(cls, products: DataFrame, max_joint_traits: int = 1000) -> "HedonicModel":
        """Fit the model to catalog rows with a `log_price` column.

        The `max_joint_traits` most frequent traits, weighted by their priors, co-occur most, so
        they are solved jointly from the normal equations. The rest are fitted to the residuals.
        """
        train_df = materialize(
            _with_traits(products).select("traits", "log_size", "log_price")
        )
        stats = (
            train_df.select(explode("traits").alias("trait")).groupBy("trait").count()
        )
        stats = stats.withColumn("spread", _prior_stddev(col("trait")))
        importance = col("count") * col("spread")
        top_traits = stats.orderBy(importance.desc(), "trait").take(max_joint_traits)
        if not top_traits:
            raise ValueError("there are no products to learn from")
        vocab = [row.trait for row in top_traits]
        stddevs = [row.spread for row in top_traits]
        # A constant column would make Spark fall back to an inexact solver. One synthetic row with
        # the mean price, no traits and a different size prevents that; unit effects absorb its bias.
        synthetic_row = train_df.agg(array(), avg("log_size") + 1, avg("log_price"))
        pipeline = _build_regression_pipeline(vocab, stddevs, train_df.count()).fit(
            train_df.union(synthetic_row)
        )
        ridge = pipeline.stages[-1]
        coefficients = [
            *(ridge.coefficients.toArray() * [*stddevs, 1]).tolist(),
            ridge.intercept,
        ]
        joint_effects = list(zip([*vocab, _SIZE, _INTERCEPT], coefficients))
        rare_effects = _allocate_residuals(pipeline.transform(train_df), vocab)
        return cls(
            rare_effects.union(
                products.sparkSession.createDataFrame(
                    joint_effects, to_ddl(_EFFECTS_SCHEMA)
                )
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "HedonicModel":
        store = BatchStore(spark, path, {"effects": _EFFECTS_SCHEMA})
        if not store.batches():
            raise FileNotFoundError(f"no hedonic model is saved at {path}")
        return cls(store.read_latest("effects"))

    def save(self, path: str) -> None:
        """Save the model as the latest version at `path`."""
        store = BatchStore(
            self.effects.sparkSession, path, {"effects": _EFFECTS_SCHEMA}
        )
        with store.new_batch() as version:
            store.write(version, "effects", self.effects)

    def predict(self, products: DataFrame) -> DataFrame:
        """Deduplicate the catalog rows and add `predicted_price`."""
        trait = explode(concat("traits", lit([_INTERCEPT, _SIZE]))).alias("trait")
        terms = _with_traits(products.distinct()).select(
            *products.columns, "log_size", trait
        )
        feature_value = when(col("trait") == _SIZE, col("log_size")).otherwise(1)
        return (
            LookupTable(self.effects, ["trait"])
            .join(terms)
            .groupBy(*products.columns)
            .agg(exp(F.sum(feature_value * col("effect"))).alias("predicted_price"))
        )


def predict_catalog_prices(
    products: DataFrame, prices: DataFrame, window: DateWindow = REPORT_WINDOW
) -> DataFrame:
    """Return the actual (geometric mean) and predicted price of each unambiguous, priced product.

    20% of the products are held out from training for evaluation, with `split` set to `test`.
    """
    unambiguous = (
        products.groupBy("product_id")
        .agg(single_value_or_null(struct(*PRODUCTS)).alias("listing"))
        .select("listing.*")
        .dropna(subset="category_id")
    )
    by_product = filter_valid_prices(prices, PRODUCT_KEY, window).groupBy("product_id")
    dataset = materialize(
        unambiguous.join(
            by_product.agg(avg(log("price")).alias("log_price")), "product_id"
        )
    )
    dataset = dataset.withColumn("split", build_train_test_split(dataset))

    train_df = dataset.filter(col("split") == TRAIN)
    if train_df.isEmpty():
        predictions = dataset.withColumn("predicted_price", lit(None).cast("double"))
    else:
        predictions = HedonicModel.fit(train_df).predict(dataset)
    actual_price = exp("log_price").alias("actual_price")
    return predictions.select(
        "product_id", "category_id", actual_price, "split", "predicted_price"
    )


def _with_traits(products: DataFrame) -> DataFrame:
    """Add `log_size` and `traits`, an array of `type=value` attributes and plain name tokens."""
    name, code = lower("name"), col("category_id")
    # If the catalog has no pack size, fall back to the product name, which usually includes it.
    parsed_pack = parse_pack_size(extract_pack_text(name))
    has_pack_size = is_positive(col("pack_size"))
    size = when(has_pack_size, col("pack_size")).otherwise(parsed_pack["pack_size"])
    unit = coalesce(when(has_pack_size, col("pack_unit")), parsed_pack["pack_unit"])
    attributes = [
        ("category", code),
        # Codes grow by two digits per level, so an unseen category inherits its ancestors' effects.
        *(("family", left(code, length(code) - digits)) for digits in (2, 4)),
        ("brand", col("brand")),
        # The unit's effect offsets the scale of its sizes, so a missing size gets its own unit.
        ("unit", when(size.isNull(), "no size").otherwise(unit)),
    ]
    encoded = array(
        *(concat_ws("", lit(f"{key}="), value) for key, value in attributes)
    )
    without_brand = replace(name, lower(coalesce("brand", lit(""))), lit(" "))
    return products.withColumns(
        {
            "traits": array_union(encoded, tokenize_name(without_brand)),
            "log_size": coalesce(log(size), lit(0)),
        }
    )


def _prior_stddev(trait: Column) -> Column:
    trait_type = when(trait.contains("="), substring_index(trait, "=", 1)).otherwise(
        "word"
    )
    return map_from_arrays(
        lit(list(TRAIT_PRIOR_STDDEVS)), lit(list(TRAIT_PRIOR_STDDEVS.values()))
    )[trait_type]


def _build_regression_pipeline(
    traits: list[str], stddevs: list[float], num_rows: int
) -> Pipeline:
    ridge = LinearRegression(
        labelCol="log_price",
        solver="normal",
        standardization=False,
        regParam=RESIDUAL_STDDEV**2 / num_rows,
    )
    scaling = Vectors.dense(stddevs)
    return Pipeline(
        stages=[
            CountVectorizerModel.from_vocabulary(
                traits, "traits", "indicators", binary=True
            ),
            ElementwiseProduct(
                scalingVec=scaling, inputCol="indicators", outputCol="scaled"
            ),
            VectorAssembler(inputCols=["scaled", "log_size"], outputCol="features"),
            ridge,
        ]
    )


def _allocate_residuals(predictions: DataFrame, joint_traits: list[str]) -> DataFrame:
    """Estimate the effects of traits outside `joint_traits` from their products' residuals.

    Each residual is split among the product's traits in proportion to their prior variances. This
    is the ridge solution if those traits occur alone or always together, and is otherwise biased
    towards zero.
    """
    excluded = from_json(lit(json.dumps(joint_traits)), "array<string>")
    variance = aggregate(
        "traits", lit(0.0), lambda acc, trait: acc + _prior_stddev(trait) ** 2
    )
    residual = F.sum(col("log_price") - col("prediction"))
    effect = (
        _prior_stddev(col("trait")) ** 2
        * residual
        / (RESIDUAL_STDDEV**2 + F.sum("variance"))
    )
    return (
        predictions.withColumn("traits", array_except("traits", excluded))
        .withColumn("variance", variance)
        .withColumn("trait", explode("traits"))
        .groupBy("trait")
        .agg(effect.alias("effect"))
    )
