"""Detect benchmark items in documents, including copies with different numbers, names or units.

Texts are converted to templates that replace such tokens with typed placeholders. Token windows
from the templates are joined by hash, the matches of each occurrence are aligned with the item,
and the slot values are checked for consistency. All steps use Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    asc,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    desc,
    explode_outer,
    expr,
    flatten,
    forall,
    get,
    greatest,
    inline,
    lag,
    last,
    least,
    lit,
    lower,
    map_from_arrays,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from milepost.llm.lookup import lookup_join
from milepost.llm.runtime import unique_column_name, text_digest, text_or_empty
from milepost.operators.columns import record
from milepost.scratch import materialize

TOKEN_PATTERN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++)*+|[$€£¥%]"
NAME = "<name>"
NUMBER = "<number>"
UNIT = "<unit>"
PRONOUN = "<pronoun>"

# Lowercase words replaced by each placeholder. Pronouns are included as they change with names.
SLOT_WORDS = {
    NUMBER: """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen
        fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty
        ninety hundred thousand million billion dozen""",
    UNIT: """$ € £ ¥ % percent cent cents dollar dollars euro euros pound pounds yen
        second seconds minute minutes hour hours day days week weeks month months year years
        mm cm m km millimeters centimeters meter meters metre metres kilometer kilometers kilometre
        kilometres inch inches foot feet ft yard yards mile miles mph kph
        mg g kg gram grams kilogram kilograms ton tons tonnes ounce ounces oz lb lbs
        ml l liter liters litre litres cup cups pint pints gallon gallons degree degrees""",
    PRONOUN: "he she they him her them his hers their",
}

# Maximum number of 64-bit words (one per row) in the Bloom filter that drops most windows before
# the join.
MAX_BLOOM_FILTER_WORDS = 2**21


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap thresholds for flagging a document as contaminated.

    A document is contaminated if ``quoted_tokens`` tokens of an item appear verbatim, ignoring
    case and punctuation, or if template matches cover at least the fraction ``coverage`` of the
    item with consistent slot values. Matching uses windows of ``window`` tokens; shorter items
    must appear verbatim in full.
    """

    window: int = 6
    quoted_tokens: int = 13
    coverage: float = 0.7


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Flag documents that contain benchmark items.

    Adds ``contaminated`` and ``n_items``, plus ``item_id``, ``coverage`` and ``reparameterised``
    for the item with the highest coverage. Ties are broken by the smallest item id.

    Results depend only on the text, so duplicate rows get the same result and document ids are
    ignored. Null and empty texts in ``docs`` or ``benchmark`` never match. Duplicate items count
    once, and an item without an id is reported with a null ``item_id``. Other columns pass through.
    """
    best_match = F.min(
        record(gap=-col("coverage"), item_id=col("item_id"), changed=col("changed"))
    )
    by_digest = _find_occurrences(docs, benchmark, config).groupBy("digest")
    findings = by_digest.agg(
        count_distinct("item").alias("n_items"), best_match.alias("best")
    )
    finding_col = unique_column_name(docs, "finding")
    finding = col(finding_col)
    output_columns = {
        "contaminated": finding.isNotNull(),
        "n_items": coalesce(finding["n_items"], lit(0)),
        "item_id": finding["item_id"],
        "coverage": coalesce(-finding["gap"], lit(0.0)),
        "reparameterised": coalesce(finding["changed"], lit(False)),
    }
    findings = materialize(findings.select("digest", "n_items", "best.*"))
    return (
        lookup_join(docs, text_digest(), findings, finding_col)
        .withColumns(output_columns)
        .drop(finding_col)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag and return the rest unchanged."""
    digests = materialize(
        _find_occurrences(docs, benchmark, config).select("digest").distinct()
    )
    finding_col = unique_column_name(docs, "finding")
    return (
        lookup_join(docs, text_digest(), digests, finding_col)
        .filter(col(finding_col).isNull())
        .drop(finding_col)
    )


def _find_occurrences(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return one row per occurrence of an item in a text that meets an overlap threshold.

    Matches are grouped into one occurrence when their shifts (text position minus item position)
    differ by at most the window size, which allows for inserted or deleted words.
    """
    shift_window = Window.partitionBy("digest", "item").orderBy("shift")
    starts_occurrence = col("shift") - lag("shift").over(shift_window) > config.window
    matches = _match_windows(docs, benchmark, config.window).withColumn(
        "is_new", starts_occurrence
    )
    matches = matches.withColumn("occurrence", count_if("is_new").over(shift_window))

    def collect_distinct(tokens: Column) -> Column:
        return array_distinct(flatten(collect_set(tokens)))

    def is_unchanged(token: Column) -> Column:
        return token["was"] == token["now"]

    def count_matched_tokens(condition: Column) -> Column:
        """Count matched positions in both the item and the text, and return the smaller count.

        A short run of identical tokens matches everywhere in a longer run, inflating that side.
        """
        position_columns = (col("aligned.place"), col("text_places"))
        return least(
            *(
                F.size(collect_distinct(when(condition, positions)))
                for positions in position_columns
            )
        )

    occurrences = matches.groupBy(
        "digest", "item", "item_id", "length", "occurrence"
    ).agg(
        collect_distinct(col("aligned")).alias("tokens"),
        (count_matched_tokens(lit(True)) / col("length")).alias("coverage"),
        count_matched_tokens(forall("aligned", is_unchanged)).alias("quoted"),
    )
    is_verbatim_match = col("quoted") >= least(lit(config.quoted_tokens), "length")
    is_template_match = (col("coverage") >= config.coverage) & _has_consistent_slots(
        col("tokens")
    )
    contaminated = occurrences.filter(is_verbatim_match | is_template_match)
    return contaminated.withColumn("changed", ~forall("tokens", is_unchanged))


def _has_consistent_slots(tokens: Column) -> Column:
    """Check that names and units are substituted consistently and distinct names stay distinct.

    Two numbers in an item may be equal by chance, so one number may have two different substitutes.
    """

    def count_conflicts(slot_type: str, field: str) -> Column:
        slots = F.filter(tokens, lambda token: token["kind"] == slot_type)
        pairs = transform(
            slots, lambda token: record(was=token["was"], now=token["now"])
        )
        return F.size(array_distinct(pairs)) - F.size(array_distinct(slots[field]))

    name_unit_conflicts = (
        count_conflicts(NAME, "was")
        + count_conflicts(NAME, "now")
        + count_conflicts(UNIT, "was")
    )
    return (name_unit_conflicts == 0) & (count_conflicts(NUMBER, "was") <= 1)


def _match_windows(docs: DataFrame, benchmark: DataFrame, width: int) -> DataFrame:
    """Return each window shared by a distinct text and an item, with its ``aligned`` tokens."""
    item_windows = _build_item_windows(benchmark, width)
    literal_widths_df = (
        item_windows.filter("is_literal").select(F.size("was")).distinct()
    )
    literal_widths = sorted(
        literal_width for (literal_width,) in literal_widths_df.collect()
    )
    doc_windows = _build_windows(
        docs.select(text_digest().alias("digest"), "text"), width, literal_widths
    )
    context_start = greatest(col("start") - col("before"), lit(0))
    context_tokens = F.slice(
        "tokens", context_start + 1, col("start") - context_start + width + col("after")
    )
    candidates = _apply_bloom_filter(doc_windows, item_windows).select(
        "key",
        "digest",
        "start",
        context_start.alias("first"),
        context_tokens.alias("near"),
    )

    start = col("start") + col("offset")
    size = F.size("was")
    tokens = when(start >= 0, F.slice("near", start - col("first") + 1, size))
    doc_words = transform(tokens, lambda token: lower(token))
    caseless = transform(doc_words, _to_slot_type)
    matches_shape = col("shape").isin(caseless, zip_with(tokens, caseless, _mask_name))
    matches = (
        candidates.distinct()
        .join(item_windows, "key")
        .filter((col("offset") == 0) | matches_shape)
    )
    item_positions = sequence("item_start", col("item_start") + size - 1).alias("place")
    return matches.select(
        "digest",
        "item",
        "item_id",
        "length",
        (start - col("item_start")).alias("shift"),
        sequence(start, start + size - 1).alias("text_places"),
        arrays_zip(item_positions, "kind", "was", doc_words.alias("now")).alias(
            "aligned"
        ),
    )


def _build_item_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Return each item window with its anchor's join ``key`` and its ``offset`` from that anchor.

    A window with fewer than two non-placeholder words would match any table in a document. It is
    therefore matched by its literal words, or by its ``shape`` only at the expected offset from
    the nearest selective window (the anchor) on either side.
    An item shorter than ``width`` produces a single literal window.
    """
    items = benchmark.select("item_id", "text").distinct()
    items = items.withColumn("item", xxhash64("item_id", "text"))
    view, length = col("view"), F.size("words")
    size = least(length, lit(width))

    def slice_window(tokens: Column | str) -> Column:
        return F.slice(tokens, col("start") + 1, width)

    shape = slice_window(when(view == 0, col("template")).otherwise(col("caseless")))
    n_unmasked = F.size(F.filter(shape, lambda token: ~token.startswith("<")))
    is_literal = view >= 2
    is_selective = (size == width) & (n_unmasked >= 2)
    is_needed = when(is_literal, (view == size + 1) & ~is_selective).otherwise(
        size == width
    )
    windows = _build_windows(items, width, range(1, width + 1))
    windows = windows.filter((col("start") + size <= length) & is_needed).select(
        "item",
        "item_id",
        "view",
        length.alias("length"),
        col("start").alias("item_start"),
        slice_window("template").alias("kind"),
        slice_window("words").alias("was"),
        shape.alias("shape"),
        is_literal.alias("is_literal"),
        when(is_literal | is_selective, struct("key", "start")).alias("anchor"),
    )
    nearest_anchors = [
        last("anchor", ignorenulls=True).over(
            Window.partitionBy("item", "view").orderBy(order)
        )
        for order in (asc("item_start"), desc("item_start"))
    ]
    offset = col("item_start") - col("start")
    anchored = (
        windows.withColumn("anchor", array(*nearest_anchors))
        .select("*", inline(array_distinct(array_compact("anchor"))))
        .withColumns({"offset": offset, "shape": when(offset != 0, col("shape"))})
    )
    return materialize(anchored.drop("anchor", "start", "view").distinct())


def _build_windows(
    texts: DataFrame, width: int, literal_widths: Sequence[int]
) -> DataFrame:
    """Tokenise each text and return one row per window and ``view``, with a hashed join ``key``.

    View 0 is the ``template``. Names are detected by capitalisation, which may differ in a copy,
    so view 1 (``caseless``) leaves them unmasked. The remaining views hash the literal ``words``,
    one view for each of ``literal_widths``.
    """
    tokens = regexp_extract_all(text_or_empty(), lit(TOKEN_PATTERN), 0)
    views = (
        texts.withColumn("tokens", tokens)
        .withColumn("words", transform("tokens", lambda token: lower(token)))
        .withColumn("caseless", transform("words", _to_slot_type))
        .withColumn("template", zip_with("tokens", "caseless", _mask_name))
    )
    last_start = F.size("words") - min(literal_widths, default=width)
    # explode_outer stops the optimizer from adding an array size filter that would tokenise again.
    window_start = explode_outer(when(last_start >= 0, sequence(lit(0), last_start)))
    windows = views.withColumn("start", window_start)

    def get_window_tokens(view: str, size: int) -> list[Column]:
        return [get(view, col("start") + offset) for offset in range(size)]

    keys = [
        xxhash64(*get_window_tokens(view, width)) for view in ("template", "caseless")
    ]
    keys += [
        xxhash64(lit(size), *get_window_tokens("words", size))
        for size in literal_widths
    ]
    return windows.select("*", posexplode_outer(array(*keys)).alias("view", "key"))


def _to_slot_type(word: Column) -> Column:
    slot_types = {
        slot_word: slot_type
        for slot_type, words in SLOT_WORDS.items()
        for slot_word in words.split()
    }
    slot_type_map = map_from_arrays(
        lit(list(slot_types)), lit(list(slot_types.values()))
    )
    is_numeral = (word < ":") & (word >= "0")
    return (
        when(is_numeral, NUMBER)
        .when(word.isin(*slot_types), slot_type_map[word])
        .otherwise(word)
    )


def _mask_name(token: Column, caseless: Column) -> Column:
    is_name = (
        (token != caseless) & ~caseless.startswith("<") & token.rlike(r"^\p{Lu}\p{Ll}")
    )
    return when(is_name, NAME).otherwise(caseless)


def _apply_bloom_filter(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Prefilter document windows with a Bloom filter of the item keys (no false negatives).

    The added ``before`` and ``after`` columns bound the token distance between an anchor and the
    item windows that use its key.
    """
    key = col("key")
    n_words = min(MAX_BLOOM_FILTER_WORDS, 2 ** item_windows.count().bit_length())
    word_index = key.bitwiseAND(n_words - 1).alias("word")
    bit_mask = expr(
        " | ".join(
            f"shiftleft(1L, int(key >> {shift} & 63))" for shift in (32, 40, 48, 56)
        )
    )
    context_bounds = (-F.min("offset")).alias("before"), F.max("offset").alias("after")
    bloom_filter = broadcast(
        item_windows.groupBy(word_index).agg(
            bit_or(bit_mask).alias("bits"), *context_bounds
        )
    )
    has_all_bits = col("bits").bitwiseAND(bit_mask) == bit_mask
    return (
        doc_windows.select("*", word_index)
        .join(bloom_filter, "word")
        .filter(has_all_bits)
    )
