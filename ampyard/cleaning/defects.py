"""Inject known defects into clean sessions and stations to test cleaning at production scale."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    lower,
    pmod,
    sequence,
    upper,
    when,
    xxhash64,
)

from ampyard.functions.dates import format_day_first_time, format_iso_time

# Fraction of sessions and stations affected by each defect.
SESSION_DEFECTS = {
    "alt_format": 0.15,
    "energy_blanked": 0.03,
    "sign_flipped": 0.01,
    "upper_cased": 0.10,
    "repeated": 0.015,
}
STATION_DEFECTS = {"lower_cased": 0.08, "repeated": 0.03}
_DRAW_STEPS = 2**40


def defect_flags(key: str, rates: Mapping[str, float], seed: int) -> dict[str, Column]:
    """Return an independent flag per defect. Hashing keeps flags stable across row orders and task retries."""
    return {
        defect: pmod(xxhash64(lit(seed), lit(defect), key), lit(_DRAW_STEPS))
        < rate * _DRAW_STEPS
        for defect, rate in rates.items()
    }


def add_session_defects(sessions: DataFrame, seed: int = 0) -> DataFrame:
    """Inject billing defects, adding a flag column per defect to mark the selected rows."""
    flags = defect_flags("session_id", SESSION_DEFECTS, seed)
    start = col("start_time")
    cost = col("cost_eur")
    payment = col("payment_method")
    return sessions.withColumns(flags).withColumns(
        {
            "start_time": when(
                col("alt_format"), format_day_first_time(start)
            ).otherwise(format_iso_time(start)),
            "energy_kwh": when(~col("energy_blanked"), col("energy_kwh")),
            "cost_eur": when(col("sign_flipped"), -cost).otherwise(cost),
            "payment_method": when(col("upper_cased"), upper(payment)).otherwise(
                payment
            ),
        }
    )


def add_station_defects(stations: DataFrame, seed: int = 0) -> DataFrame:
    """Inject station dump defects, adding a flag column per defect to mark the selected rows."""
    label = when(col("lower_cased"), lower("connector_type")).otherwise(
        col("connector_type")
    )
    flagged = stations.withColumns(defect_flags("station_id", STATION_DEFECTS, seed))
    return flagged.withColumn("connector_type", label).withColumnRenamed(
        "data_source", "source"
    )


def to_raw_format(corrupted: DataFrame) -> DataFrame:
    """Convert to the raw extract format: duplicate `repeated` rows and drop derived and flag columns."""
    exploded = corrupted.withColumn(
        "copy", explode(sequence(lit(0), col("repeated").cast("int")))
    )
    return exploded.drop(
        "copy", "session_date", "session_hour", *SESSION_DEFECTS, *STATION_DEFECTS
    )
