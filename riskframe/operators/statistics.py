"""Fitted statistics for feature engineering, and their serialisation as a name/value table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, substr, try_divide, when

from riskframe.catalog import SCHEMAS
from riskframe.functions.numbers import finite
from riskframe.operators.lookup import Lookup
from riskframe.schema import CLEAN_FIELDS, NUMERIC_FEATURES
from riskframe.sources.local import create_local_table

# Columns capped by default: some inputs at their Tukey fence, the rest at their 99th percentile.
IQR_CAPPED_INPUTS = ("num_bank_accounts", "num_credit_card", "num_credit_inquiries")
CAPPED_INPUTS = (*IQR_CAPPED_INPUTS, "total_emi_per_month")
RATIO_FEATURES = (
    "debt_to_income_ratio",
    "emi_to_income_ratio",
    "invest_to_income_ratio",
)
PRESSURE_FEATURES = ("financial_stress_index", "credit_hunger_score")
CREDIT_MIX_INTERACTIONS = ("creditmix_x_debt", "creditmix_x_interest")
CAPPED_FEATURES = (*RATIO_FEATURES, *PRESSURE_FEATURES, *CREDIT_MIX_INTERACTIONS)

# Inputs whose missing values are imputed with the median.
MEDIAN_INPUTS = (
    "monthly_balance",
    "credit_history_age_months",
    "outstanding_debt",
    "interest_rate",
)
INCOME_BRACKETS = ("Low", "Medium", "High", "Very High")

# Fallback imputation values for when no fitted statistic is available.
DEFAULT_BALANCE = 0.0
DEFAULT_MIX_ORDINAL = 1.0

CAP_PREFIX = "cap:"
MEDIAN_PREFIX = "median:"
MIX_MODE = "mode:credit_mix_ordinal"
INCOME_QUARTILES = ("income_quartile:1", "income_quartile:2", "income_quartile:3")
BRACKET_BALANCE_PREFIX = "bracket_balance:"
OCCUPATION_BALANCE_PREFIX = "occupation_balance:"

_SCALAR_NAMES = (
    *(CAP_PREFIX + name for name in CAPPED_FEATURES),
    *(MEDIAN_PREFIX + name for name in MEDIAN_INPUTS),
    MIX_MODE,
    *INCOME_QUARTILES,
    *(BRACKET_BALANCE_PREFIX + name for name in INCOME_BRACKETS),
)


@dataclass(frozen=True)
class Recipe:
    """Options and thresholds for feature engineering.

    ``fenced`` inputs are capped at Q3 + ``fence_width`` * IQR. ``divisor_offset`` prevents division
    by zero for customers without income or credit history. Delayed payments are flagged above
    ``tolerated_delays``, and credit utilization is flagged above ``high_utilization`` percent.
    """

    fenced: Sequence[str] = IQR_CAPPED_INPUTS
    fence_width: float = 1.5
    percentile_capped: Sequence[str] = CAPPED_INPUTS[len(IQR_CAPPED_INPUTS) :]
    divisor_offset: float = 1.0
    mix_ordinals: Mapping[str, float] = field(
        default_factory=lambda: {"Bad": 0, "Standard": 1, "Good": 2}
    )
    tolerated_delays: float = 2
    high_utilization: float = 35

    def __post_init__(self) -> None:
        numeric_fields = [name for name in CLEAN_FIELDS if name in NUMERIC_FEATURES]
        if invalid_inputs := [
            name for name in self.capped_inputs if name not in numeric_fields
        ]:
            raise ValueError(
                f"Cannot cap {invalid_inputs}. Choose from {numeric_fields}."
            )
        if (
            len(set(self.capped_inputs)) < len(self.capped_inputs)
            or not self.mix_ordinals
        ):
            raise ValueError(
                "An input can have only one cap, and credit mixes need ordinals."
            )

    @property
    def capped_inputs(self) -> tuple[str, ...]:
        return (*self.fenced, *self.percentile_capped)


@dataclass(frozen=True)
class Statistics:
    """The training data statistics required for feature engineering.

    The few dozen scalars are inlined into query plans as literals. Occupation is free text with
    unbounded cardinality, so its medians stay in a lookup table of ``occupation`` and
    ``occupation_balance``. A missing statistic is skipped during capping and imputation.
    """

    scalars: Mapping[str, float] = field(default_factory=dict)
    occupation_balances: Lookup | None = None
    recipe: Recipe = Recipe()

    def cap(self, feature: str) -> float | None:
        return self.scalars.get(CAP_PREFIX + feature)

    def median(self, feature: str) -> float | None:
        return self.scalars.get(MEDIAN_PREFIX + feature)

    def bracket_balance(self, bracket: str) -> float | None:
        return self.scalars.get(BRACKET_BALANCE_PREFIX + bracket)

    @property
    def overall_balance(self) -> float:
        return self.scalars.get(MEDIAN_PREFIX + "monthly_balance", DEFAULT_BALANCE)

    @property
    def mix_mode(self) -> float:
        return self.scalars.get(MIX_MODE, DEFAULT_MIX_ORDINAL)

    @property
    def income_quartiles(self) -> tuple[float, ...]:
        """The three income bracket boundaries, or an empty tuple if any is missing."""
        boundaries = tuple(self.scalars.get(name) for name in INCOME_QUARTILES)
        return () if None in boundaries else boundaries

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row of ``stat_name`` and ``stat_value`` per statistic."""
        rows = (
            {"stat_name": name, "stat_value": value}
            for name, value in self.scalars.items()
        )
        scalars_df = create_local_table(spark, rows, SCHEMAS["model_stats"]).coalesce(1)
        if self.occupation_balances is None:
            return scalars_df
        stat_name = concat(lit(OCCUPATION_BALANCE_PREFIX), "occupation")
        return scalars_df.union(
            self.occupation_balances.table.select(stat_name, "occupation_balance")
        )

    @classmethod
    def from_table(cls, df: DataFrame, config: Recipe = Recipe()) -> "Statistics":
        """Load stored statistics, ignoring unknown names and non-finite values."""
        stat_name = col("stat_name")
        finite_df = filter_finite_statistics(df)
        balances_df = finite_df.filter(
            stat_name.startswith(OCCUPATION_BALANCE_PREFIX)
        ).select(
            substr(stat_name, lit(len(OCCUPATION_BALANCE_PREFIX) + 1)).alias(
                "occupation"
            ),
            col("stat_value").alias("occupation_balance"),
        )
        input_cap_names = (CAP_PREFIX + feature for feature in config.capped_inputs)
        scalars = finite_df.filter(
            stat_name.isin(*_SCALAR_NAMES, *input_cap_names)
        ).collect()
        return cls(dict(scalars), Lookup.pin(balances_df), config)


def filter_finite_statistics(df: DataFrame) -> DataFrame:
    """Return the stored statistics that have a finite value."""
    return df.filter(finite(col("stat_value")).isNotNull()).select(
        "stat_name", "stat_value"
    )


def compare_statistics(stored_df: DataFrame, fresh_df: DataFrame) -> DataFrame:
    """Full outer join stored and recomputed statistics to measure drift."""
    old_df = filter_finite_statistics(stored_df).withColumnRenamed(
        "stat_value", "stored_value"
    )
    new_df = fresh_df.withColumnRenamed("stat_value", "fresh_value")
    presence = (
        when(col("stored_value").isNull(), "fresh_only")
        .when(col("fresh_value").isNull(), "stored_only")
        .otherwise("both")
    )
    return old_df.join(new_df, "stat_name", "full").withColumns(
        {
            "presence": presence,
            "fresh_to_stored": try_divide("fresh_value", "stored_value"),
        }
    )
