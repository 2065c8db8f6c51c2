"""Extract the main text of web pages using a wrapper (page template) learned for each host."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    crc32,
    lit,
    lower,
    map_from_entries,
    nullif,
    posexplode,
    regexp_extract,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    when,
)

from milepost.llm.articles import MIN_OCCURRENCES, extract_article_text
from milepost.llm.html_tree import parse
from milepost.llm.lookup import lookup_join
from milepost.llm.runtime import (
    map_batches,
    prepare_workers,
    unique_column_name,
    text_or_empty,
)
from milepost.llm.wrappers import Wrapper, checksum, slots
from milepost.scratch import materialize

HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
WRAPPER_SCHEMA = "host string, wrapper binary"
LEARNED_SCHEMA = f"{WRAPPER_SCHEMA}, page binary, slots array<long>, texts array<long>"
LABEL_COUNT_SCHEMA = "host string, tag string, label string, pages long"
PATTERNS_PER_TASK = 2**16
MERGE_TASKS_PER_HOST = 256

# If a tag has more rare names than this on one host, its names describe content, not layout.
VARYING_NAMES_THRESHOLD = 32

# A text's count is stored in the wrapper if it occurs at least once per this many pages.
# Counts of rarer texts are stored per page.
COMMON_FREQUENCY_DIVISOR = 16


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """Return one serialized ``wrapper`` per ``host``, learned from all of its pages.

    Each task learns from its own partition, so only wrappers and counts are shuffled.
    Wrappers are merged in two stages to spread the work for a large host across many tasks.
    """
    partials = _learn_partial_wrappers(pages)
    return _merge_partial_wrappers(partials, _count_repeated_texts(partials))


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add each page's article as ``text``, learning ``wrappers`` from the pages if not provided.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are
    removed. Character references are decoded, whitespace within a block is collapsed to one space,
    and blocks are separated by a blank line.

    Null or empty HTML and pages without an article produce an empty string. Malformed markup is
    parsed on a best-effort basis. If the URL is null or has no known host, the wrapper is learned
    from that page alone. Duplicate rows get the same text, ids are ignored, and other columns pass
    through.
    """
    prepare_workers(pages.sparkSession)
    partials = _learn_partial_wrappers(pages)
    repeated_texts = _count_repeated_texts(partials)
    if wrappers is None:
        wrappers = _merge_partial_wrappers(partials, repeated_texts)
    site_col = unique_column_name(pages, "site")
    counts_col = unique_column_name(pages, "own")
    pages = lookup_join(
        pages, _page_digest(), _counts_by_page(partials, repeated_texts), counts_col
    )
    pages = lookup_join(
        pages, _extract_host(), wrappers.select("host", "wrapper"), site_col
    )
    extract_udf = arrow_udf(_extract_articles, "string")
    text = extract_udf(
        text_or_empty("html"), col(site_col)["wrapper"], col(counts_col)["counts"]
    )
    return pages.withColumn("text", text).drop(site_col, counts_col)


def _learn_partial_wrappers(pages: DataFrame) -> DataFrame:
    """Return each task's partial ``wrapper`` rows by host, plus a row of checksums per ``page``."""
    host_pages = pages.select(
        _extract_host().alias("host"),
        text_or_empty("html").alias("html"),
        _page_digest(),
    )
    host_pages = host_pages.filter(col("host").isNotNull())
    with_names = lookup_join(
        host_pages, col("host"), _find_recurring_names(host_pages.drop("page")), "site"
    )
    return materialize(
        map_batches(
            with_names.select(*host_pages.columns, "site.names"),
            _learn_partition,
            LEARNED_SCHEMA,
        )
    )


def _explode_text_occurrences(partials: DataFrame) -> DataFrame:
    exploded = posexplode(arrays_zip("slots", "texts")).alias("at", "seen")
    slot = col("seen.slots").alias("slot")
    text = col("seen.texts").alias("text")
    return partials.select("host", "page", exploded).select(
        "host", "page", "at", slot, text
    )


def _count_repeated_texts(partials: DataFrame) -> DataFrame:
    """Return the exact ``count`` of each (host, slot, text) that occurs more than once."""
    counts = (
        _explode_text_occurrences(partials)
        .groupBy("host", "slot", "text")
        .count()
        .filter(col("count") > 1)
    )
    pages_per_host = materialize(
        partials.groupBy("host").agg(F.count("page").alias("pages"))
    )
    is_common = col("count") * COMMON_FREQUENCY_DIVISOR >= col("site.pages")
    counts = lookup_join(counts, col("host"), pages_per_host, "site").withColumn(
        "is_common", is_common
    )
    return materialize(counts.drop("site"))


def _merge_partial_wrappers(
    partials: DataFrame, repeated_texts: DataFrame
) -> DataFrame:
    def merge_by_host(df: DataFrame, *salt_keys: Column) -> DataFrame:
        partitioned = df.repartition("host", *salt_keys).sortWithinPartitions(
            "host", "wrapper"
        )
        return map_batches(partitioned, _merge_partition, WRAPPER_SCHEMA)

    wrappers = partials.select("host", "wrapper").filter(col("wrapper").isNotNull())
    wrappers = merge_by_host(wrappers, crc32("wrapper") % MERGE_TASKS_PER_HOST)
    common_by_host = repeated_texts.filter("is_common").groupBy("host")
    counts = common_by_host.agg(
        collect_list(array("slot", "text", "count")).alias("counts")
    )
    return materialize(
        merge_by_host(wrappers.unionByName(counts, allowMissingColumns=True))
    )


def _counts_by_page(partials: DataFrame, repeated_texts: DataFrame) -> DataFrame:
    """Return JSON (position, count) pairs for each page's repeated texts not held in its wrapper.

    The number of these texts grows with the size of the host, so storing them in the wrapper would
    inflate the data joined to every page.
    """
    join_key = concat_ws(" ", "host", "slot", "text")
    rare_texts = repeated_texts.filter(~col("is_common")).select(
        join_key.alias("key"), "count"
    )
    occurrences = lookup_join(
        _explode_text_occurrences(partials), join_key, rare_texts, "rare"
    ).filter(col("rare").isNotNull())
    counts = to_json(collect_set(array("at", "rare.count")))
    return materialize(occurrences.groupBy("page").agg(counts.alias("counts")))


def _find_recurring_names(host_pages: DataFrame) -> DataFrame:
    """Return ``Wrapper.names`` as JSON for each host that has any, counted over all its pages."""
    by_label = map_batches(host_pages, _count_labels, LABEL_COUNT_SCHEMA).groupBy(
        "host", "tag", "label"
    )
    by_tag = by_label.agg(F.sum("pages").alias("pages")).groupBy("host", "tag")
    is_recurring = col("pages") >= MIN_OCCURRENCES
    tag_stats = by_tag.agg(
        count_if(~is_recurring).alias("rare"),
        collect_list(when(is_recurring, col("label"))).alias("labels"),
    )
    names_json = to_json(map_from_entries(collect_list(struct("tag", "labels"))))
    varying_tags = tag_stats.filter(col("rare") > VARYING_NAMES_THRESHOLD)
    return materialize(varying_tags.groupBy("host").agg(names_json.alias("names")))


def _extract_host() -> Column:
    return nullif(lower(regexp_extract(text_or_empty("url"), HOST_PATTERN, 1)), lit(""))


def _page_digest() -> Column:
    """Return a 16-byte hash of the page's host and HTML, or null if it has no host."""
    page = concat(_extract_host(), lit("/"), text_or_empty("html"))
    return substring(unhex(sha2(page, 256)), 1, 16).alias("page")


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)


def _serialize_wrappers(wrappers: dict[str, Wrapper]) -> pa.RecordBatch:
    serialized = pa.array(
        [wrapper.to_bytes() for wrapper in wrappers.values()], pa.binary()
    )
    return pa.record_batch(
        {"host": pa.array(list(wrappers), pa.string()), "wrapper": serialized}
    )


def _count_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        page_counts = Counter()
        for host, html in _iter_rows([batch]):
            page_counts.update(
                {(host, node.tag, node.label) for node in parse(html).named()}
            )
        if page_counts:
            columns = [
                pa.array(column)
                for column in (*zip(*page_counts), list(page_counts.values()))
            ]
            yield pa.record_batch(columns, names=["host", "tag", "label", "pages"])


def _learn_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    checksum_fields = dict.fromkeys(("slots", "texts"), pa.list_(pa.int64()))
    schema = pa.schema(
        {"host": pa.utf8(), "wrapper": pa.binary(), "page": pa.binary()}
        | checksum_fields
    )
    wrappers, buffered_size = {}, 0
    for batch in batches:
        output_rows = []
        for host, html, digest, names_json in _iter_rows([batch]):
            page = parse(html)
            if not page.parts:
                continue
            if host not in wrappers:
                wrappers[host] = Wrapper(names=json.loads(names_json or "{}"))
            wrapper = wrappers[host]
            buffered_size -= wrapper.size
            wrapper.add_page(page, count_texts=False)
            buffered_size += wrapper.size
            page_slots = slots(page)
            paths = [path for path, _ in page_slots]
            text_checksums = [checksum(node.text) for _, node in page_slots]
            output_rows.append(
                {"host": host, "page": digest, "slots": paths, "texts": text_checksums}
            )
            if buffered_size > PATTERNS_PER_TASK:
                output_rows += _serialize_wrappers(wrappers).to_pylist()
                wrappers, buffered_size = {}, 0
        yield pa.RecordBatch.from_pylist(output_rows, schema)
    yield pa.RecordBatch.from_pylist(_serialize_wrappers(wrappers).to_pylist(), schema)


def _merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge wrappers by host. A row with a null wrapper holds the host's common text counts."""
    wrappers, buffered_size = {}, 0
    for host, rows in groupby(_iter_rows(batches), key=lambda row: row[0]):
        wrapper = wrappers[host] = Wrapper()
        counts_by_path = defaultdict(dict)
        for _, serialized, *counts in rows:
            if serialized is None:
                for path, text_checksum, count in counts[0]:
                    counts_by_path[path][text_checksum] = count
            else:
                wrapper.merge(Wrapper.from_bytes(serialized))
        for path, slot in slots(wrapper.root):
            slot.strings = counts_by_path[path]
        buffered_size += wrapper.size
        if buffered_size > PATTERNS_PER_TASK:
            yield _serialize_wrappers(wrappers)
            wrappers, buffered_size = {}, 0
    yield _serialize_wrappers(wrappers)


def _extract_articles(
    pages: pa.Array, wrappers: pa.Array, counts: pa.Array
) -> pa.Array:
    load_wrapper = lru_cache(maxsize=256)(Wrapper.from_bytes)
    texts = []
    for html, serialized, counts_json in zip(pages, wrappers, counts):
        page = parse(html.as_py())
        if serialized.is_valid:
            wrapper = load_wrapper(serialized.as_py())
        else:
            wrapper = Wrapper()
            wrapper.add_page(page)
        if counts_json.is_valid:
            nodes = [node for _, node in slots(page)]
            for position, count in json.loads(counts_json.as_py()):
                nodes[position].times_seen = count
        texts.append(extract_article_text(page, wrapper))
    return pa.array(texts, pa.string())
