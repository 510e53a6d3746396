"""Random samples, splits, folds and bootstraps.

All randomness comes from hashing the seed and ``id_cols``, which must uniquely identify each row.
Results are therefore deterministic regardless of row order, partitioning or retries. Exact sizes
require several passes over the input, so materialize it first if it is expensive to compute.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    get,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
)

from statloom.functions.expressions import constant
from statloom.functions.numbers import finite
from statloom.functions.randomness import poisson_count, random_bits, uniform
from statloom.operators.counting import count_by
from statloom.operators.joins import attach
from statloom.operators.ordering import (
    BUCKET,
    all_buckets_window,
    bucket_group_column,
    bucket_key,
    preceding_buckets_window,
    add_row_numbers,
    add_running_totals,
)
from statloom.operators.quantiles import QUARTILES, compute_quantiles
from statloom.settings import SHUFFLE_PARTITIONS
from statloom.storage import materialize, spread

RESAMPLE = "resample"

# Leading hash bits used for histogram buckets. Kept small so counts pre-aggregate within each task.
_HISTOGRAM_BITS = 9


@dataclass(frozen=True)
class Resamples:
    """Analysis (training) and assessment (evaluation) sets of all resamples, keyed by `RESAMPLE`.

    This layout lets one Spark job run a recipe or model step for all resamples at once.
    """

    analysis: DataFrame
    assessment: DataFrame
    numbers: range

    @classmethod
    def holdout(cls, train: DataFrame, test: DataFrame) -> "Resamples":
        """Wrap a single train/test split as resample 0."""
        analysis, assessment = (df.withColumn(RESAMPLE, lit(0)) for df in (train, test))
        return cls(analysis, assessment, range(1))

    @classmethod
    def from_subsets(cls, df: DataFrame, times: int) -> "Resamples":
        """Build resamples from the output of `monte_carlo_splits`."""
        analysis, assessment = (subset(df, name) for name in ("analysis", "assessment"))
        return cls(analysis, assessment, range(1, times + 1))

    @classmethod
    def from_folds(cls, df: DataFrame, folds: int) -> "Resamples":
        """Build resamples from the output of `assign_folds`. Resample k holds out fold k."""
        analysis = _copies(df, folds).where(col(RESAMPLE) != col("fold")).drop("fold")
        return cls(
            analysis, df.withColumnRenamed("fold", RESAMPLE), range(1, folds + 1)
        )

    @classmethod
    def from_draws(cls, df: DataFrame, times: int) -> "Resamples":
        """Build resamples from the output of `add_bootstrap_draws`, with one row per draw."""
        draws_df = explode_bootstrap_draws(df).drop("subset")
        in_bag_df = draws_df.withColumn(
            "draws", explode(array_repeat("draws", col("draws")))
        )
        out_of_bag_df = draws_df.where(col("draws") == 0)
        return cls(
            in_bag_df.drop("draws"), out_of_bag_df.drop("draws"), range(1, times + 1)
        )

    def with_holdout(self, train: DataFrame, test: DataFrame) -> "Resamples":
        """Add the full train/test split as resample 0, for the final fit."""
        final = Resamples.holdout(train, test)
        return Resamples(
            self.analysis.unionByName(final.analysis),
            self.assessment.unionByName(final.assessment),
            range(self.numbers.stop),
        )


def subset(df: DataFrame, name: str) -> DataFrame:
    """Filter to one subset of a split, such as ``train`` or ``test``."""
    return df.where(col("subset") == name)


def sample_rows(df: DataFrame, n: int, id_cols: Sequence[str], seed: int) -> DataFrame:
    """Sample exactly ``n`` rows (all, if fewer) without replacement, numbered by ``draw_no``."""
    sort_keys = [random_bits(seed, "sample", *id_cols), *id_cols]
    sampled_df = df.orderBy(*sort_keys).limit(n)
    return sampled_df.select(
        row_number().over(Window.orderBy(*sort_keys)).alias("draw_no"), "*"
    )


def train_test_split(
    df: DataFrame,
    id_cols: Sequence[str],
    seed: int,
    fraction: float = 0.75,
    strata: Sequence[str] = (),
) -> DataFrame:
    """Add ``subset``: ``train`` for exactly floor(fraction * n) rows per stratum, else ``test``."""
    split_df = _assign_random_splits(
        df,
        id_cols,
        random_bits(seed, "split", *id_cols),
        strata,
        _make_fraction_cutoffs(fraction),
    )
    return _label_subsets(split_df, "train", "test")


def stable_split(
    df: DataFrame, id_cols: Sequence[str], seed: int, fraction: float = 0.75
) -> DataFrame:
    """Assign each row's ``subset`` independently of other rows. Split sizes are approximate."""
    is_train = uniform(seed, "stable split", *id_cols) < fraction
    return df.withColumn("subset", when(is_train, "train").otherwise("test"))


def assign_quartile_strata(df: DataFrame, col_name: str) -> DataFrame:
    """Add ``stratum``: the value's quartile bin, 1 to 4 (upper bound inclusive), or 0 if missing."""
    cutoffs_df = compute_quantiles(df, col_name, QUARTILES).select(
        array(*QUARTILES).alias("_cuts")
    )
    bin_index = sum(
        (col("_cuts")[i] < finite(col_name)).cast("int") for i in range(len(QUARTILES))
    )
    return (
        attach(df, cutoffs_df, [])
        .withColumn("stratum", coalesce(bin_index + 1, lit(0)))
        .drop("_cuts")
    )


def assign_folds(
    df: DataFrame,
    id_cols: Sequence[str],
    seed: int,
    folds: int = 10,
    strata: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based ``fold`` column. Fold sizes within a stratum differ by at most one row."""
    if folds < 2:
        raise ValueError("cross-validation needs at least two folds")

    def get_cutoffs(size: Column) -> list[Column]:
        return [ceil(size * fold / folds) for fold in range(1, folds)]

    split_df = _assign_random_splits(
        df, id_cols, random_bits(seed, "folds", *id_cols), strata, get_cutoffs
    )
    return split_df.withColumn("fold", col("_part") + 1).drop("_part")


def monte_carlo_splits(
    df: DataFrame,
    id_cols: Sequence[str],
    seed: int,
    times: int = 25,
    fraction: float = 0.75,
    strata: Sequence[str] = (),
) -> DataFrame:
    """Generate independent random splits of exact size.

    Each row appears once per `RESAMPLE`, labeled ``analysis`` or ``assessment``.
    """
    random_key = random_bits(seed, "monte carlo", RESAMPLE, *id_cols)
    split_df = _assign_random_splits(
        _copies(df, times),
        id_cols,
        random_key,
        [RESAMPLE, *strata],
        _make_fraction_cutoffs(fraction),
    )
    return _label_subsets(split_df, "analysis", "assessment")


def balance_classes(
    df: DataFrame,
    id_cols: Sequence[str],
    label_col: str,
    seed: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a ``kept`` flag for downsampling each class to the size of its group's minority class."""
    quotas = count_by(df, [*by, label_col]).groupBy(*by).agg(F.min("n").alias("_quota"))
    random_key = random_bits(seed, "balance", *by, *id_cols)
    # Include the quota in the strata so the cutoff can reference it. This does not subdivide them.
    quota = bucket_group_column("_quota")
    split_df = _assign_random_splits(
        attach(df, quotas, by),
        id_cols,
        random_key,
        [*by, label_col, "_quota"],
        lambda _: [quota],
    )
    return split_df.withColumn("kept", col("_part") == 0).drop("_part", "_quota")


def add_bootstrap_draws(
    df: DataFrame,
    id_cols: Sequence[str],
    seed: int,
    times: int = 25,
    strata: Sequence[str] = (),
) -> DataFrame:
    """Add a ``draws`` array with the number of times each resample drew the row.

    A resample makes exactly n draws with replacement from a stratum of n rows. Rows are numbered,
    each generates one random row number per resample, and the counts per number are joined back.
    """
    random_key = random_bits(seed, "numbering", *id_cols)
    num_bits = (4 * SHUFFLE_PARTITIONS.get(df.sparkSession)).bit_length()
    bucketed_df = df.withColumns(
        {"_row": lit(1), BUCKET: _random_bucket(random_key, strata, num_bits)}
    )
    numbered_df = materialize(
        add_running_totals(bucketed_df, ["_row"], [random_key, *id_cols])
    )
    sampled_row_number = (
        pmod(random_bits(seed, "bootstrap", RESAMPLE, "_luck"), col("_row_total")) + 1
    )
    count_aggs = (
        count_if(col(RESAMPLE) == resample_id) for resample_id in range(1, times + 1)
    )
    row_seeds_df = spread(
        numbered_df.select(*strata, "_row_total", random_key.alias("_luck"))
    )
    draw_counts_df = (
        _copies(row_seeds_df, times)
        .groupBy(bucket_key(strata, sampled_row_number).alias("_seat"))
        .agg(array(*count_aggs).cast("array<int>").alias("draws"))
    )
    draws = coalesce("draws", array_repeat(lit(0), times)).alias("draws")
    keyed_df = numbered_df.withColumn("_seat", bucket_key(strata, col("_row_running")))
    return keyed_df.join(draw_counts_df.hint("merge"), "_seat", "left").select(
        *df.columns, draws
    )


def explode_bootstrap_draws(df: DataFrame) -> DataFrame:
    """Explode the output of `add_bootstrap_draws` to one row per input row and `RESAMPLE`.

    Out-of-bag rows are labeled ``assessment``.
    """
    other_cols = [name for name in df.columns if name != "draws"]
    exploded_df = df.select(*other_cols, posexplode("draws").alias(RESAMPLE, "draws"))
    subset_label = when(col("draws") > 0, "analysis").otherwise("assessment")
    return exploded_df.withColumns(
        {RESAMPLE: col(RESAMPLE) + 1, "subset": subset_label}
    )


def poisson_bootstraps(
    df: DataFrame, id_cols: Sequence[str], seed: int, resample_ids: Sequence[int]
) -> DataFrame:
    """Replicate each row once per `RESAMPLE` and add its bootstrap weight as ``draws``.

    Draws are independent Poisson counts, so a resample has n rows on average and no shuffle is
    needed (Hanley and MacGibbon 2006). Resample 0 is the apparent resample: every row has weight 1.
    """
    uniform_sample = uniform(seed, "poisson", col("_row_bits"), RESAMPLE)
    draws = when(col(RESAMPLE) == 0, 1).otherwise(poisson_count(col("_chance")))
    return (
        df.withColumn("_row_bits", random_bits(seed, "row", *id_cols))
        .withColumn(RESAMPLE, explode(constant(list(resample_ids), "array<int>")))
        .withColumn("_chance", uniform_sample)
        .withColumn("draws", draws)
        .drop("_row_bits", "_chance")
    )


def _copies(df: DataFrame, times: int) -> DataFrame:
    if times < 1:
        raise ValueError("there must be at least one resample")
    return df.withColumn(RESAMPLE, explode(sequence(lit(1), lit(times))))


def _make_fraction_cutoffs(fraction: float) -> Callable[[Column], list[Column]]:
    if not 0 <= fraction <= 1:
        raise ValueError("the share must lie between 0 and 1")
    # Use Decimal because 0.29 * 100 is slightly less than 29 in floating point.
    return lambda size: [floor(size * lit(Decimal(str(fraction)))).cast("long")]


def _label_subsets(
    split_df: DataFrame, first_label: str, second_label: str
) -> DataFrame:
    subset_label = when(col("_part") == 0, first_label).otherwise(second_label)
    return split_df.withColumn("subset", subset_label).drop("_part")


def _random_bucket(random_key: Column, strata: Sequence[str], num_bits: int) -> Column:
    """Assign ordered, equal-width buckets within each stratum from the key's leading bits."""
    return bucket_key(strata, shiftright(random_key, 64 - num_bits))


def _assign_random_splits(
    df: DataFrame,
    id_cols: Sequence[str],
    random_key: Column,
    strata: Sequence[str],
    get_cutoffs: Callable[[Column], list[Column]],
) -> DataFrame:
    """Add ``_part`` by splitting each stratum at ``get_cutoffs(n)`` rows in ``random_key`` order.

    The full table is neither sorted nor shuffled. A histogram of the random keys locates the
    bucket containing each cutoff. Only those buckets are ranked to find the boundary keys, and
    every row is then compared against these boundaries.
    """
    sort_key = struct(random_key.alias("_luck"), *id_cols)
    bucketed_df = df.withColumns(
        {
            "_ticket": sort_key,
            BUCKET: _random_bucket(random_key, strata, _HISTOGRAM_BITS),
        }
    )

    cutoffs = get_cutoffs(col("size"))
    histogram = count_by(bucketed_df, [BUCKET]).withColumns(
        {
            "before": coalesce(F.sum("n").over(preceding_buckets_window()), lit(0)),
            "size": F.sum("n").over(all_buckets_window()),
        }
    )
    boundary_buckets = (
        histogram.select("*", posexplode(array(*cutoffs)).alias("_cut", "place"))
        .withColumn("_rank", col("place") - col("before") + 1)
        .where(col("_rank").between(1, col("n")))
        .select(BUCKET, "_cut", "_rank")
    )
    candidates_df = attach(bucketed_df, boundary_buckets, [BUCKET], "inner").select(
        *strata, "_cut", "_rank", "_ticket"
    )
    boundary_keys = (
        add_row_numbers(candidates_df, ["_ticket"], [*strata, "_cut"], "_place")
        .where(col("_place") == col("_rank"))
        .groupBy(*strata)
        .agg(collect_list("_ticket").alias("_openers"))
    )
    boundary_checks = (
        get("_openers", i) <= col("_ticket") for i in range(len(cutoffs))
    )
    split_index = sum(when(condition, 1).otherwise(0) for condition in boundary_checks)
    return attach(bucketed_df, boundary_keys, strata).select(
        *df.columns, split_index.alias("_part")
    )
