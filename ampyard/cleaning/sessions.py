"""Clean the billing records of charging sessions.

Deduplication keeps the earliest ingested record per session and runs before validation. A session whose
earliest record is invalid is therefore dropped, and a late duplicate never changes previously loaded data.
"""

from collections.abc import Sequence
from decimal import Decimal
from enum import Enum
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    hour,
    lit,
    monotonically_increasing_id,
    when,
)

from ampyard.functions.dates import day_of, parse_billing_time
from ampyard.functions.numbers import rounded_quotient, to_decimal
from ampyard.functions.text import canonical_label
from ampyard.operators.copies import (
    deduplicate_keep_earliest,
    split_duplicate_candidates,
    subtract_kept_rows,
    should_prefilter_duplicates,
)
from ampyard.operators.filters import where_parsed
from ampyard.operators.joins import lookup_join
from ampyard.operators.ranking import with_position
from ampyard.session import materialize
from ampyard.sources.schemas import CLEAN_SCHEMAS, as_struct

# Missing meter readings are imputed at this fraction of rated power, capped at a large battery's capacity.
LOAD_FACTOR = Decimal("0.85")
MAX_ESTIMATE_KWH = 95
# Canonical spellings of the common payment methods.
PAYMENT_METHODS = ("App", "RFID Card", "Contactless Card", "Ad-Hoc Qr")
SERIAL_FORMAT = "SESS-%07d"


class DetailLevel(Enum):
    """The level of billing detail a job needs. Each value lists the trailing columns to drop.

    Deduplication compares every column, so Spark can't prune these from the scan or shuffle automatically.
    """

    FULL = ()
    AMOUNTS = ("connector_type", "payment_method")
    TIMES = ("energy_kwh", "cost_eur", "connector_type", "payment_method")


def deduplicate_sessions(raw: DataFrame, count_as: str | None = None) -> DataFrame:
    """Return the earliest ingested raw record for each session."""
    return deduplicate_keep_earliest(raw, "session_id", "ingested_at", count_as)


def deduplicate_session_history(
    raw: DataFrame, stations: DataFrame | None = None, count_as: str | None = None
) -> DataFrame:
    """Like `deduplicate_sessions`, for stored data where most records are unique and need no sort or shuffle.

    If `stations` is given, `power_kw` is added using `with_rated_power`.
    """
    records = raw if stations is None else with_rated_power(raw, stations)
    if not should_prefilter_duplicates(raw):
        return deduplicate_sessions(records, count_as)
    unique_records, candidates = split_duplicate_candidates(records, "session_id", raw)
    if count_as:
        unique_records = unique_records.withColumn(count_as, lit(1))
    return unique_records.unionByName(deduplicate_sessions(candidates, count_as))


def parse_time_columns() -> dict[str, Column]:
    """Return expressions that parse start time and duration. Unparseable values become null."""
    return {
        "start_time": parse_billing_time("start_time"),
        "duration_min": to_decimal("duration_min", 8, 1),
    }


def parse_amount_columns() -> dict[str, Column]:
    """Return expressions that parse energy and cost. Unparseable values become null."""
    return {name: to_decimal(name, 8, 2) for name in ("energy_kwh", "cost_eur")}


def rejection_reason() -> Column:
    """Return the reason a raw record fails validation, or null if it is valid."""
    time_columns = parse_time_columns()
    has_duration = (time_columns["duration_min"] > 0).eqNullSafe(True)
    return when(time_columns["start_time"].isNull(), "bad_timestamp").when(
        ~has_duration, "bad_duration"
    )


def valid_session_date() -> Column:
    """Return the session date of a raw record, or null if the record is invalid."""
    time_columns = parse_time_columns()
    return when(
        time_columns["duration_min"] > 0, time_columns["start_time"].cast("date")
    )


def _parse_valid_records(records: DataFrame) -> DataFrame:
    parsed = where_parsed(
        records.withColumns(parse_time_columns()), "start_time", "duration_min > 0"
    )
    return parsed.withColumns(
        {"session_date": day_of("start_time"), "session_hour": hour("start_time")}
    )


@cache
def _estimated_energy() -> Column:
    estimate = rounded_quotient(
        col("duration_min") * col("power_kw") * lit(LOAD_FACTOR), lit(60), 2
    )
    return (
        when(estimate > MAX_ESTIMATE_KWH, MAX_ESTIMATE_KWH)
        .otherwise(estimate)
        .try_cast("decimal(8,2)")
    )


def with_rated_power(records: DataFrame, stations: DataFrame) -> DataFrame:
    """Look up `power_kw` for raw records with a missing energy reading.

    If the stations can't be broadcast, those few records are joined separately. Doing this before
    `deduplicate_sessions` avoids reading the shuffle output for all sessions twice.
    """
    power_lookup = stations.select("station_id", "power_kw")
    is_energy_missing = parse_amount_columns()["energy_kwh"].isNull()
    enriched = lookup_join(
        records,
        power_lookup,
        ["station_id"],
        spread_by="session_id",
        only=is_energy_missing,
    )
    return enriched.select(*records.columns, "power_kw")


def _repair_amounts(sessions: DataFrame, stations: DataFrame) -> DataFrame:
    enriched = (
        sessions
        if "power_kw" in sessions.columns
        else with_rated_power(sessions, stations)
    )
    enriched = enriched.withColumns(parse_amount_columns())
    energy = coalesce("energy_kwh", _estimated_energy())
    return enriched.withColumns({"energy_kwh": energy, "cost_eur": F.abs("cost_eur")})


def repair_sessions(
    records: DataFrame,
    stations: DataFrame,
    keep: Sequence[str] = (),
    detail: DetailLevel = DetailLevel.FULL,
) -> DataFrame:
    """Clean already deduplicated session records, passing through the `keep` columns."""
    sessions = _parse_valid_records(records)
    if detail is not DetailLevel.TIMES:
        sessions = _repair_amounts(sessions, stations)
    if detail is DetailLevel.FULL:
        sessions = sessions.withColumn(
            "payment_method", canonical_label("payment_method", PAYMENT_METHODS)
        )
    columns = [
        name
        for name in as_struct(CLEAN_SCHEMAS["charging_sessions"]).names
        if name not in detail.value
    ]
    return sessions.selectExpr(*columns, *keep)


def clean_sessions(
    raw: DataFrame, stations: DataFrame, detail: DetailLevel = DetailLevel.FULL
) -> DataFrame:
    """Return one cleaned row per valid session, looking up rated power in the already cleaned `stations`."""
    deduplicated = deduplicate_session_history(
        raw.drop(*detail.value), None if detail is DetailLevel.TIMES else stations
    )
    return repair_sessions(deduplicated, stations, detail=detail)


def rejected_sessions(raw: DataFrame) -> DataFrame:
    """Return every raw record dropped by `clean_sessions`, with its rejection `reason`.

    Records known to be unique are validated without a shuffle.
    """
    columns = [
        "session_id",
        "station_id",
        "start_time",
        "duration_min",
        "cost_eur",
        "ingested_at",
    ]
    if not should_prefilter_duplicates(raw):
        return _rejected_among_duplicates(raw, columns)
    unique_records, candidates = split_duplicate_candidates(
        raw.drop(*DetailLevel.AMOUNTS.value), "session_id"
    )
    invalid = unique_records.select(
        *columns, rejection_reason().alias("reason")
    ).dropna(subset="reason")
    return _rejected_among_duplicates(materialize(candidates), columns).unionByName(
        invalid
    )


def _rejected_among_duplicates(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rejected records by finding the few duplicated or invalid sessions and comparing only their rows.

    Duplicates may match in every column, so their position in the scan of `raw` distributes them across tasks.
    """
    deduplicated = deduplicate_sessions(
        raw.drop(*DetailLevel.AMOUNTS.value), "copies"
    ).withColumn("reason", rejection_reason())
    flagged = materialize(deduplicated.filter("copies > 1 or reason is not null"))
    duplicated_sessions = flagged.filter("copies > 1")
    indexed = raw.select(*columns, monotonically_increasing_id().alias("place"))
    joined = lookup_join(
        indexed,
        duplicated_sessions.select("session_id", "copies"),
        ["session_id"],
        spread_by="place",
    )
    duplicates = subtract_kept_rows(
        joined.dropna(subset="copies").select(*columns),
        duplicated_sessions.select(*columns),
    )
    invalid = flagged.dropna(subset="reason").select(*columns, "reason")
    return duplicates.withColumn("reason", lit("duplicate")).unionByName(invalid)


def number_sessions(sessions: DataFrame) -> DataFrame:
    """Assign consecutive serial numbers to all sessions, ordered by start time."""
    start_times = sessions.select("session_id", "start_time")
    numbered = with_position(start_times, ["start_time", "session_id"], "serial")
    return numbered.withColumn("serial_id", format_string(SERIAL_FORMAT, "serial"))
