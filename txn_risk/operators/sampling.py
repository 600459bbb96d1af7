"""Class balancing, exact-size sampling and chronological splitting."""

import math
from bisect import bisect_right
from dataclasses import dataclass
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    floor,
    lit,
    md5,
    monotonically_increasing_id,
    raise_error,
    struct,
    unix_date,
    when,
)

from txn_risk.functions.times import truncate_to_day, time_literal
from txn_risk.operators.ordering import numbered
from txn_risk.schemas import LABEL
from txn_risk.session import materialize

FIT_FRACTION = 0.8
TIME_ORDER = ("transaction_time", "trans_num")


@dataclass(frozen=True)
class ClassBalance:
    """Row counts of the legitimate and fraud classes. Neither class may be empty."""

    legitimate: int
    frauds: int

    def __post_init__(self):
        if not (self.legitimate and self.frauds):
            raise ValueError(
                f"both classes are needed, but there are {self.legitimate} legitimate "
                f"and {self.frauds} fraud rows"
            )

    @classmethod
    def of(cls, rows: DataFrame) -> "ClassBalance":
        """Count the labelled rows in each class."""
        return cls(*rows.agg(cls.sizes()).first()[0])

    @staticmethod
    def sizes() -> Column:
        """Return both class counts as one aggregate, so they can be computed in the same pass as others."""
        return array(*[count_if(col(LABEL) == label) for label in (0, 1)])

    @property
    def rows(self) -> int:
        return self.legitimate + self.frauds

    def class_rows(self) -> Column:
        """Return the size of each row's class."""
        return (
            when(col(LABEL) == 1, self.frauds).otherwise(self.legitimate).cast("bigint")
        )

    def balanced_weight(self) -> Column:
        """Return sample weights that sum to `rows`, split equally between the classes."""
        return self.rows / (2 * self.class_rows())

    def boosting_weight(self) -> Column:
        """Return sample weights of 1 for legitimate rows, with fraud rows upweighted to the same total."""
        return self.legitimate / self.class_rows()


def random_sort_key(key: str, seed: int, salt: str) -> Column:
    """Return a uniformly distributed hex string determined only by the seed, the salt and the row's key.

    Sorting by it gives the same permutation regardless of input order, partitioning or retries.
    """
    return md5(concat(lit(f"{salt}:{seed}:"), col(key)))


def shuffled(rows: DataFrame, key: str, seed: int) -> DataFrame:
    """Add `position`, a random permutation of 1 to n, and n as `group_rows`."""
    with_sort_key = rows.withColumn("ticket", random_sort_key(key, seed, "shuffle"))
    return numbered(with_sort_key, [], ["ticket", key]).drop("ticket")


def shuffled_union(left: DataFrame, right: DataFrame, seed: int) -> DataFrame:
    """Union two DataFrames, keeping duplicates, and add a random `position` from 1 to n.

    Rows are first numbered in order of their content, so each duplicate gets a distinct sort key.
    """
    combined = left.unionByName(right).withColumn("copy", monotonically_increasing_id())
    indexed = numbered(combined, [], combined.columns).select(
        *left.columns, col("position").alias("ordinal")
    )
    return shuffled(indexed, "ordinal", seed).select(*left.columns, "position")


def balanced_sample(
    rows: DataFrame, key: str, seed: int, sample_size: int | None = None
) -> DataFrame:
    """Sample `sample_size` labelled rows without replacement, half of them fraud, in random order.

    An odd size gives the extra row to the legitimate class. The default is the largest possible
    balanced sample. `key` must be unique. Adds `position`.
    """
    if sample_size is not None and sample_size < 2:
        raise ValueError(f"a balanced sample needs at least 2 rows, not {sample_size}")
    rows = materialize(rows)
    available = ClassBalance.of(rows)
    if sample_size is None:
        sample_size = 2 * min(available.legitimate, available.frauds)
    requested = ClassBalance(
        legitimate=math.ceil(sample_size / 2), frauds=sample_size // 2
    )
    if (
        requested.legitimate > available.legitimate
        or requested.frauds > available.frauds
    ):
        raise ValueError(f"cannot draw {requested} from {available}")

    cutoff = when(
        col(LABEL) == 1, _sort_key_cutoff(requested.frauds, available.frauds)
    ).when(
        col(LABEL) == 0, _sort_key_cutoff(requested.legitimate, available.legitimate)
    )
    candidates = rows.withColumn("ticket", random_sort_key(key, seed, "draw")).filter(
        col("ticket") <= cutoff
    )
    class_limit = when(
        col("group_rows") >= requested.class_rows(), requested.class_rows()
    ).otherwise(
        raise_error(lit("too few low lottery tickets; draw again with another seed"))
    )
    sampled = numbered(candidates, [LABEL], ["ticket", key]).filter(
        col("position") <= class_limit
    )
    return shuffled(sampled.select(*rows.columns), key, seed).drop("group_rows")


def _sort_key_cutoff(sample_size: int, population_size: int) -> str:
    """Return an upper bound on the sort key, so that only rows likely to be sampled are sorted.

    By the Chernoff bound, fewer than `sample_size` keys fall below it with probability under e^-100.
    """
    expected_candidates = sample_size + 100 + math.sqrt(100**2 + 200 * sample_size)
    return (
        f"{min(int(expected_candidates / population_size * 2**128), 2**128 - 1):032x}"
    )


def split_by_time(rows: DataFrame, fit_fraction: float = FIT_FRACTION) -> DataFrame:
    """Add `position` in time order and `split`: 'fit' for the earliest `fit_fraction`, else 'validation'.

    Rows are split by position, with timestamp ties broken by `trans_num`, so the sizes are exact.
    """
    if not 0 < fit_fraction < 1:
        raise ValueError(
            f"the share to fit on must lie between 0 and 1, not {fit_fraction}"
        )
    fit_size = floor(col("group_rows") * Decimal(str(fit_fraction)))
    split_name = when(col("position") <= fit_size, "fit").otherwise("validation")
    ordered = numbered(rows, [], TIME_ORDER)
    return ordered.withColumn("split", split_name).drop("group_rows")


def fit_and_validation(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the fit and validation sets of `split_by_time` as filters on `rows`. Timestamps must not be null.

    Daily row counts locate the day of the split boundary, so only that day's timestamps and ids are sorted.
    """
    day = unix_date(truncate_to_day("transaction_time"))
    sort_key = struct(*TIME_ORDER)
    daily_counts = sorted(rows.groupBy(day.alias("day")).count().collect())
    if not daily_counts:
        raise ValueError("there are no rows to split")
    offsets = list(accumulate((count for _, count in daily_counts), initial=0))
    fit_size = math.floor(offsets[-1] * Decimal(str(FIT_FRACTION)))
    day_index = bisect_right(offsets, fit_size) - 1
    day_rows = numbered(
        rows.filter(day == daily_counts[day_index].day).select(*TIME_ORDER),
        [],
        TIME_ORDER,
    )
    time, trans_num = (
        day_rows.filter(col("position") > fit_size - offsets[day_index])
        .agg(F.min(sort_key))
        .first()[0]
    )
    is_validation = sort_key >= struct(
        time_literal(time).alias("transaction_time"), lit(trans_num).alias("trans_num")
    )
    return rows.filter(~is_validation), rows.filter(is_validation)
