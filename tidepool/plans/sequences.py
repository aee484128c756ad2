"""Sequence jobs: sessions over ``browse_log``, turning points of ``price_ticks``, stay
merging of ``stay_records`` and the global order of the integers in ``log_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.columns import strip_blanks
from tidepool.operators import sequences as S
from tidepool.plans._common import table


def sessionize(spark: SparkSession, base_dir: str, gap_minutes: float = 30,
               split_on_equal: bool = True) -> DataFrame:
    """Every click with its member's session number; a gap of 30 minutes or more splits."""
    clicks = table(spark, base_dir, "browse_log")
    return S.sessionize(clicks, "user_id", "click_time", gap_minutes, split_on_equal)


def session_stats(spark: SparkSession, base_dir: str, gap_minutes: float = 30) -> DataFrame:
    """Start, duration and steps of each browsing session."""
    clicks = table(spark, base_dir, "browse_log")
    return S.session_stats(clicks, "user_id", "click_time", gap_minutes)


def price_peaks_troughs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intraday peaks and troughs per security and day, in time-of-day order."""
    return S.peaks_troughs(table(spark, base_dir, "price_ticks"))


def merge_stays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stays of a user at one place merged by the summed-minutes rule."""
    return S.merge_stays(table(spark, base_dir, "stay_records"))


def valid_integers(lines: DataFrame) -> DataFrame:
    """Integers of the ``numbers/`` files: blanks stripped, 64-bit decimal integers only."""
    text = strip_blanks(F.col("value"))
    nums = lines.where(F.col("file").startswith("numbers/")).select(text.alias("t"))
    return (nums.where(F.col("t").rlike(r"^-?[0-9]+\z"))
            .select(F.col("t").try_cast("long").alias("value"))
            .where(F.col("value").isNotNull()))


def global_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """All integers of the ``numbers/`` files in one global ascending order, ranked from 1."""
    return S.global_rank(valid_integers(table(spark, base_dir, "log_lines")))
