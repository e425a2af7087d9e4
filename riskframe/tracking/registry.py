"""The model registry: numbered versions of each model, and the aliases that point at them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from riskframe.functions.numbers import fill_null
from riskframe.operators.lookup import Lookup
from riskframe.operators.ordering import with_row_number
from riskframe.session import checkpoint
from riskframe.sources.tables import open_keyed_table

CHAMPION = "champion"


def _highest_version(is_eligible: Column) -> Column:
    return F.max(when(is_eligible, struct("version_no", "version_id", "run_id")))


def resolve_aliases(versions_df: DataFrame) -> DataFrame:
    """Return the highest version assigned to each alias of each model."""
    latest_version = _highest_version(lit(True)).alias("holder")
    aliases_df = (
        versions_df.dropna(subset="alias_name")
        .groupBy("model_name", "alias_name")
        .agg(latest_version)
    )
    return aliases_df.select("model_name", "alias_name", "holder.*")


def with_champion_flag(versions_df: DataFrame) -> DataFrame:
    """Add ``is_champion``, which is true for at most one version of each model."""
    champions_df = resolve_aliases(versions_df).filter(col("alias_name") == CHAMPION)
    flags_df = champions_df.select("version_id", lit(True).alias("is_champion"))
    return versions_df.join(flags_df, "version_id", "left").fillna(False, "is_champion")
