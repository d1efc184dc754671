"""Temperature mixing: drawing a budget of tokens from sources at flattened weights.

A source's weight is its share of the tokens raised to an exponent, normalised. The exponent is
bisected between 1, the natural mix, and 0, equal weights. Each source then fills its part of the
budget in epochs. An epoch is a fresh permutation of the source's blocks of documents, and the last
one stops before the document that would overrun the budget.

A source of n documents has about sqrt(n) blocks, so no window sees more rows than that. The cut
is a single point per source, which each row is compared with where it lies.

Tokens are words. A null source is a source like any other, a null id does not matter, and a text
without words is never drawn. Repeated rows each count, and are drawn together. A table without
words gives an empty result.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from basketline.llm.frames import WORD_PATTERN, document_id, uniform, sanitized_text
from basketline.operators.lookup import LookupTable
from basketline.schemas import unique_column_name
from basketline.sources.scratch import materialize

DRAW_COLUMNS = ("source_weight", "epoch", "position")

# One job evaluates every midpoint that this many halvings could ask for.
_BISECTIONS_PER_JOB = 7
_NUM_SEARCH_JOBS = 3


@dataclass(frozen=True)
class TemperatureMix:
    """Flatten the mix until it has `target_entropy`, or a source would pass `max_repeats` epochs.

    The entropy is a share of that of equal weights. `budget` is in tokens, by default as many as
    the corpus has; one that the natural mix cannot fill within `max_repeats` is refused.
    """

    target_entropy: float = 0.98
    max_repeats: float = 4.0
    budget: int | None = None
    seed: int = 0

    def draw(self, docs: DataFrame) -> DataFrame:
        """A row for each time that a document is drawn, with all of its columns.

        `source_weight`, `epoch` and `position` are added, replacing columns of those names. Sorting
        by `position`, from 0 to about 1, interleaves the sources block by block.
        """
        return self._drawn(docs, DRAW_COLUMNS)

    def resample(self, docs: DataFrame) -> DataFrame:
        """The same rows as `draw`, with no column added or replaced."""
        return self._drawn(docs, ())

    def weights(self, docs: DataFrame) -> DataFrame:
        """Each `source` with its `tokens`, the `exponent`, its `weight` and its token `quota`."""
        quotas = self._quotas(
            docs.select(_source_join_key(), token_count().alias("tokens"))
        )
        source = col("origin")[0].alias("source")
        return quotas.select(source, "tokens", "exponent", "weight", "quota")

    def _drawn(self, docs: DataFrame, names: tuple[str, ...]) -> DataFrame:
        rows = materialize(
            docs.select(_source_join_key(), self._key(), token_count().alias("tokens"))
        )
        quotas = materialize(self._quotas(rows))
        origin, plan, epoch = (
            unique_column_name(docs, name) for name in ("origin", "plan", "turn")
        )
        cuts = self._cuts(rows, quotas)
        plans = quotas.join(cuts, "origin").select("origin", struct("*"), "documents")
        plans = LookupTable(
            plans.toDF(origin, plan, "documents"), [origin], "documents"
        )

        own = col(plan)
        last = struct(self._block_rank(own, own["epochs"], self._key()), self._key())
        draws = own["epochs"] + (last < own["cut"]).cast("long")
        progress = col(epoch) + uniform(self._block_rank(own, col(epoch), self._key()))
        added = own["weight"], col(epoch), progress * own["tokens"] / own["quota"]
        return (
            plans.join(
                docs.filter(sanitized_text().rlike(WORD_PATTERN)).withColumn(
                    origin, _source_join_key()
                )
            )
            .withColumn(epoch, explode(when(draws > 0, sequence(lit(0), draws - 1))))
            .withColumns(dict(zip(names, added)))
            .drop(origin, plan, epoch)
        )

    def _quotas(self, rows: DataFrame) -> DataFrame:
        tokens = col("tokens")
        sources = rows.filter(tokens > 0).groupBy("origin")
        sources = sources.agg(
            count("*").alias("documents"), F.sum(tokens).alias("tokens")
        )
        sources = materialize(sources)
        mix = self._bisect(sources)
        weight = F.pow(tokens, mix.exponent) / mix.mass
        return (
            sources.withColumns({"exponent": lit(mix.exponent), "weight": weight})
            .withColumn("quota", F.round(weight * mix.budget).cast("long"))
            .withColumns(
                {"epochs": expr("quota div tokens"), "rest": col("quota") % tokens}
            )
            .withColumn("blocks", ceil(sqrt("documents")))
        )

    def _bisect(self, sources: DataFrame) -> Row:
        """The mix at the largest exponent that has the entropy, or the least within the limit."""
        low = 0.0
        high = 1.0
        points = 1 << _BISECTIONS_PER_JOB
        for _ in range(_NUM_SEARCH_JOBS):
            mixes = self._mixes(sources, low, (high - low) / points, points)
            if not mixes:
                return Row(exponent=1.0, mass=1.0, budget=0)
            if not mixes[-1].within_limit:
                raise ValueError(
                    "the budget needs more than max_repeats epochs of every source"
                )
            if mixes[-1].flat_enough:
                return mixes[-1]
            while len(mixes) > 2:
                middle = len(mixes) // 2
                lower = mixes[middle].within_limit and not mixes[middle].flat_enough
                mixes = mixes[: middle + 1] if lower else mixes[middle:]
            low, high = mixes[0].exponent, mixes[1].exponent
        return mixes[0] if mixes[0].within_limit else mixes[1]

    def _mixes(
        self, sources: DataFrame, low: float, step: float, steps: int
    ) -> list[Row]:
        """What the mix is like at evenly spaced exponents. Sources are never collected."""
        tokens = col("tokens")
        exponent = col("exponent")
        mass = F.sum(F.pow(tokens, exponent))
        budget = F.sum(tokens) if self.budget is None else lit(self.budget)
        entropy = (
            log(mass) - exponent * F.sum(F.pow(tokens, exponent) * log(tokens)) / mass
        )
        # The smallest source is repeated most.
        repeats = budget * F.pow(F.min(tokens), exponent - 1) / mass
        return sorted(
            sources.withColumn("step", explode(sequence(lit(0), lit(steps))))
            .withColumn("exponent", low + step * col("step"))
            .groupBy(exponent)
            .agg(
                mass.alias("mass"),
                budget.alias("budget"),
                (entropy + 1e-12 >= self.target_entropy * log(count("*"))).alias(
                    "flat_enough"
                ),
                (repeats <= self.max_repeats).alias("within_limit"),
            )
            .collect()
        )

    def _cuts(self, rows: DataFrame, quotas: DataFrame) -> DataFrame:
        """Per source, the block rank and key of the first document that the last epoch leaves."""
        own = col("plan")
        plans = quotas.select("origin", struct("*").alias("plan"), "documents")
        rank = self._block_rank(own, own["epochs"], col("key"))
        rows = LookupTable(plans, ["origin"], "documents").join(rows)
        rows = rows.select("origin", rank, "key", "tokens", own["rest"].alias("rest"))
        blocks = LookupTable(
            _find_first_over_budget(rows, ["origin"], "rank"),
            ["origin", "rank"],
            "rows",
        )
        cuts = _find_first_over_budget(
            blocks.join(rows.drop("rest")), ["origin", "rank"], "key"
        )
        return cuts.select("origin", struct("rank", "key").alias("cut"))

    def _key(self) -> Column:
        return xxhash64(lit(self.seed), document_id(), sanitized_text()).alias("key")

    def _block_rank(self, plan: Column, epoch: Column, key: Column) -> Column:
        """Where a document's block comes in one epoch's permutation."""
        block = pmod(key, plan["blocks"])
        return xxhash64(lit(self.seed), plan["origin"], epoch, block).alias("rank")


def token_count() -> Column:
    return regexp_count(sanitized_text(), lit(WORD_PATTERN)).cast("long")


def _source_join_key() -> Column:
    """The source in an array, in which a null joins like any other value."""
    return array(col("source").cast("string")).alias("origin")


def _find_first_over_budget(rows: DataFrame, within: list[str], unit: str) -> DataFrame:
    """The first unit whose tokens no longer fit into `rest`, with the `rest` left for it."""
    units = rows.groupBy(*within, unit, "rest")
    units = units.agg(F.sum("tokens").alias("tokens"), count("*").alias("rows"))
    before = F.sum("tokens").over(Window.partitionBy(*within).orderBy(unit)) - col(
        "tokens"
    )
    units = units.withColumn("rest", col("rest") - before)
    return units.filter((col("rest") >= 0) & (col("rest") < col("tokens"))).drop(
        "tokens"
    )
