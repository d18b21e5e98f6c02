"""Detect benchmark items in documents, even when their numbers, names or units have been changed.

Both sides are converted to templates that replace such words with typed placeholders (slots), and sliding
windows over the templates are joined by hash. An alignment between an item and a document counts in full if
its substitutions are consistent: each item value maps to one document value, and distinct names stay distinct.
Otherwise, only its verbatim window matches count. Everything runs as Spark SQL functions, and only windows
that pass a Bloom filter built from the benchmark are shuffled.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    arrays_zip,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    explode_outer,
    expr,
    get,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from ampyard.llm.corpus import to_keyed_rows, row_key, checkpoint_to_table, raw_text
from ampyard.session import Scratch

WINDOW_WORDS = 8
MIN_MATCHED_WORDS = 13
# Minimum number of words needed to identify an item. Shorter items are skipped, and windows with fewer
# non-placeholder words must match verbatim.
MIN_PLAIN_WORDS = 4
# The Bloom filter has at most this many 64-bit blocks, so it can be broadcast for a benchmark of any size.
BLOOM_FILTER_BLOCKS = 1 << 21

# Spelled-out numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
    billion dozen
""".split()
# Units of length, mass, volume, time, speed, energy, temperature, money and proportion.
UNITS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers
    kilometre kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres gallon gallons cup cups
    second seconds min minute minutes h hour hours day days week weeks month months year years
    mph kph knots watt watts kw kwh joule joules volt volts degree degrees celsius fahrenheit kelvin
    $ € £ ¥ cent cents dollar dollars euro euros yen usd eur gbp % percent
""".split()

# Placeholders have even symbols; all other words have odd symbols.
NUMBER, NAME, UNIT = 2, 4, 6
_WORD = r"[a-zA-Z\p{L}\p{M}]++|\p{N}++(?:[.,]\p{N}++)*+|[$€£¥%]"


def _lowercase_symbol(word: Column) -> Column:
    """Map a lowercase word to its symbol: a placeholder for a number or unit, otherwise its hash."""
    return (
        when(
            F.ascii(word).between(ord("0"), ord("9")) | word.isin(NUMBER_WORDS), NUMBER
        )
        .when(word.isin(UNITS), UNIT)
        .otherwise(xxhash64(word).bitwiseOR(1))
    )


def _case_aware_symbol(written: Column, lower: Column) -> Column:
    """Like `_lowercase_symbol`, but map mixed-case words other than numbers and units to `NAME`."""
    is_name = (
        (written != lower)
        & (written != upper(written))
        & ~lower.isin(NUMBER_WORDS + UNITS)
    )
    return when(is_name, NAME).otherwise(_lowercase_symbol(lower))


def _build_templates(df: DataFrame, key: Column) -> DataFrame:
    """Return each text's `key`, its lowercase `words`, and their symbols as `template`."""
    tokenized = df.select(
        key, regexp_extract_all(raw_text(), lit(_WORD), 0).alias("written")
    )
    lowercased = tokenized.withColumn(
        "words", transform("written", lambda word: F.lower(word))
    )
    return lowercased.select(
        "key",
        "words",
        zip_with("written", "words", _case_aware_symbol).alias("template"),
    )


def _explode_windows(templates: DataFrame, widths: Column) -> DataFrame:
    """Explode templates into one row per sliding window, identified by `width` and `start`."""
    with_width = templates.select("*", explode_outer(widths).alias("width"))
    last_start = size("words") - col("width")
    return with_width.select(
        "*", explode(when(last_start >= 0, sequence(lit(0), last_start))).alias("start")
    )


def _slice_window(array_col: str) -> Column:
    return F.slice(array_col, col("start") + 1, col("width"))


def _verbatim_hash() -> Column:
    return xxhash64(_slice_window("words"))


def _template_hash(symbols: Column, window_size: int) -> Column:
    num_literals = reduce(
        add,
        (coalesce(get(symbols, i), lit(0)).bitwiseAND(1) for i in range(window_size)),
    )
    return when(num_literals >= MIN_PLAIN_WORDS, xxhash64(symbols)).otherwise(
        _verbatim_hash()
    )


def _bloom_filter_entry() -> dict[str, Column]:
    """Return the Bloom filter block index and three-bit mask for a window's `hash`."""
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in (32, 40, 48)
    )
    return {
        "block": col("hash").bitwiseAND(BLOOM_FILTER_BLOCKS - 1),
        "bits": expr(mask_expr),
    }


def _benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return all item windows, each hashed three ways because case changes in a copy can hide its names."""
    key = struct("item_id", xxhash64(raw_text()).alias("text_hash")).alias("key")
    items = _build_templates(benchmark.select("item_id", "text").distinct(), key)
    items = items.filter(size("words") >= MIN_PLAIN_WORDS)
    items = items.withColumn("nameless", transform("words", _lowercase_symbol))
    hashes = array(
        *(
            _template_hash(_slice_window(column), window_size)
            for column in ("template", "nameless")
        ),
        _verbatim_hash(),
    )
    return _explode_windows(
        items, array(least(size("words"), lit(window_size)))
    ).select(
        col("key").alias("item"),
        size("words").alias("item_words"),
        col("start").alias("offset"),
        _slice_window("words").alias("asked"),
        _slice_window("template").alias("kinds"),
        explode(array_distinct(hashes)).alias("hash"),
    )


def _matched_words(
    docs: DataFrame, item_windows: DataFrame, window_size: int
) -> DataFrame:
    """Pair each matched item word with its document word, per alignment (`key`, `item`, `shift`).

    Windows containing a name are also looked up verbatim, since the item may be capitalised differently.
    """
    widths = sorted(
        width for (width,) in item_windows.select(size("asked")).distinct().collect()
    ) or [window_size]
    bloom = (
        item_windows.withColumns(_bloom_filter_entry())
        .groupBy("block")
        .agg(bit_or("bits").alias("set_bits"))
    )
    doc_windows = _explode_windows(
        _build_templates(docs, row_key()), lit(widths)
    ).withColumn("symbols", _slice_window("template"))
    has_name = array_contains("symbols", NAME)
    hashes = array(
        _template_hash(col("symbols"), window_size), when(has_name, _verbatim_hash())
    )
    probes = doc_windows.withColumn("hash", explode(hashes)).withColumns(
        _bloom_filter_entry()
    )
    candidates = probes.join(broadcast(bloom), "block").filter("bits & set_bits = bits")
    matches = candidates.select(
        "key", "start", "hash", _slice_window("words").alias("found")
    ).join(item_windows, "hash")
    words = matches.select(
        "*", posexplode(arrays_zip("asked", "found", "kinds")).alias("step", "word")
    )
    return words.select(
        "key",
        "item",
        "item_words",
        (col("start") - col("offset")).alias("shift"),
        (col("offset") + col("step")).alias("position"),
        (col("asked") == col("found")).alias("is_verbatim"),
        struct("word.asked", "word.found", col("word.kinds").alias("kind")).alias(
            "slot"
        ),
    )


def _is_consistent(slots: Column) -> Column:
    """Check that the distinct `slots` map each item value to one word and no two names to the same word."""

    def all_distinct(values: Column) -> Column:
        return size(array_distinct(values)) == size(values)

    name_slots = F.filter(slots, lambda slot: slot["kind"] == NAME)
    return all_distinct(slots["asked"]) & all_distinct(name_slots["found"])


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, window_size: int, min_words: int
) -> DataFrame:
    """Return one row per contaminated document `key`. Each aggregation group holds at most one item's words."""
    with Scratch(docs.sparkSession) as scratch:
        words = _matched_words(
            docs,
            checkpoint_to_table(_benchmark_windows(benchmark, window_size), scratch),
            window_size,
        )
        alignments = words.groupBy("key", "item", "item_words", "shift").agg(
            collect_set("position").alias("positions"),
            collect_set(when(col("is_verbatim"), col("position"))).alias("verbatim"),
            collect_set(
                when(col("slot.kind").isin(NUMBER, NAME, UNIT), col("slot"))
            ).alias("slots"),
        )
        is_consistent = _is_consistent(col("slots"))
        has_substitution = is_consistent & exists(
            "slots", lambda slot: slot["asked"] != slot["found"]
        )
        accepted_positions = when(is_consistent, col("positions")).otherwise(
            col("verbatim")
        )
        matches = (
            alignments.withColumn("changed", has_substitution)
            .withColumn("position", explode(accepted_positions))
            .groupBy("key", "item", "item_words")
            .agg(
                size(collect_set("position")).alias("matched"),
                F.max("changed").alias("changed"),
            )
            .filter(col("matched") >= least("item_words", lit(min_words)))
        )
        return checkpoint_to_table(
            matches.groupBy("key").agg(
                sort_array(collect_set("item.item_id")).alias("item_ids"),
                F.max(col("matched") / col("item_words")).alias("coverage"),
                F.max("changed").alias("reparameterised"),
            )
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    min_words: int = MIN_MATCHED_WORDS,
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `item_ids`, `coverage` and `reparameterised` for each document.

    A document contains an item of `benchmark` (`item_id`, `text`) if verbatim windows and consistent
    alignments match at least `min_words` of the item's words, or all words of a shorter item. Case, whitespace
    and punctuation are ignored. `coverage` is the highest matched fraction of any item, and `reparameterised`
    indicates that a placeholder's value was changed.

    Null and empty texts never match, and an empty benchmark produces no matches. Items are deduplicated, and
    long texts are not truncated. Each input row produces one output row, even if its id is null or
    duplicated; other columns are ignored.
    """
    return (
        docs.select(row_key())
        .join(_find_leaks(docs, benchmark, window_size, min_words), "key", "left")
        .select(
            "key.doc_id",
            col("coverage").isNotNull().alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce("coverage", lit(0.0)).alias("coverage"),
            coalesce("reparameterised", lit(False)).alias("reparameterised"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    min_words: int = MIN_MATCHED_WORDS,
) -> DataFrame:
    """Drop the documents that `find_contamination` would flag, preserving all input columns."""
    contaminated = _find_leaks(docs, benchmark, window_size, min_words)
    return to_keyed_rows(docs).join(contaminated, "key", "left_anti").select("row.*")
