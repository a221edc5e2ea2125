"""Extract the main text of web pages by comparing pages from the same host.

Pages are parsed once and their trees are shuffled by host; large hosts are first salted into
*lanes*. Each lane is aligned in small cohorts (see ``wrappers``), and the cohort wrappers are merged
into one per host. Text frequencies are counted per slot across the host's pages, then used to
extract each cohort's text. A task therefore holds only a few cohorts at once, whatever the host size.
"""

from __future__ import annotations

import math
import pickle
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count_distinct,
    floor,
    inline,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.llm.arrays import (
    Batches,
    coalesce_batches,
    split_batches,
    to_python_strings,
)
from ordermill.llm.dom import TEXT_TAG, Node
from ordermill.llm.frames import materialise
from ordermill.llm.urls import extract_host
from ordermill.llm.wrappers import (
    TEMPLATE_PAGES,
    TEMPLATE_SHARE,
    Wrapper,
    merge_outlines,
    page_tree,
)

_COHORT_CHARS = 4 << 20
_OUTPUT_BYTES = 2 << 20
_MAX_LARGE_HOSTS = 500_000
# Number of lanes whose wrappers are merged per step, repeated until each host has one wrapper.
_MERGED_LANES = 16

_TREE_SCHEMA = "host long, page_id long, url string, chars long, tree binary"
_WRAPPER_SCHEMA = "host long, lane long, lanes long, name string, outline binary"
_COHORT_SCHEMA = (
    f"{_WRAPPER_SCHEMA}, page_ids array<long>, urls array<string>, trees binary,"
    " blocks array<struct<story: long, slot: long, digest: long>>"
)
_MERGED_WRAPPER_SCHEMA = (
    f"{_WRAPPER_SCHEMA}, moves array<struct<slot: long, host_slot: long>>"
)
_TEXT_SCHEMA = "page_id long, url string, text string"

Rows = Iterator[dict]


def extract_main_text(
    pages: DataFrame,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    cohort_pages: int = 24,
    lane_pages: int = 96,
) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and ``n_chars`` for each input row.

    Template text, menus, adverts, forms, comments and markup are removed. Character references are
    decoded, whitespace is collapsed, and blocks are joined with single spaces in document order.

    Null or empty HTML gives empty text. Pages without a host are compared with each other. If a
    host has only one page, extraction relies on that page's structure. Duplicate rows each get
    their text, and duplicated articles are not treated as template text. Null ids pass through,
    other columns are ignored, page length is unlimited, and empty input gives empty output.
    """
    keyed_pages = pages.select(
        col(id_col).cast("long").alias("page_id"),
        col(url_col).cast("string").alias("url"),
        coalesce(col(html_col).cast("string"), lit("")).alias("html"),
    ).withColumn("host", xxhash64(extract_host(col("url"))))
    page_hash = xxhash64("page_id", "url")
    num_lanes = coalesce("lanes", lit(1))
    salted = (
        keyed_pages.mapInArrow(_parse_pages, _TREE_SCHEMA)
        .join(broadcast(_find_large_hosts(keyed_pages, lane_pages)), "host", "left")
        .withColumns({"lane": pmod(page_hash, num_lanes), "lanes": num_lanes})
    )
    ordered = salted.repartition("host", "lane").sortWithinPartitions(
        "host", "lane", page_hash
    )
    cohorts = materialise(
        _map_rows(ordered, partial(_align_pages, size=cohort_pages), _COHORT_SCHEMA),
        "cohorts",
    )
    template_blocks = materialise(_constants(cohorts), "constants")
    with_templates = cohorts.select("name", "page_ids", "urls", "trees").join(
        template_blocks, "name", "left"
    )
    return _map_rows(with_templates, _extract_cohort_texts, _TEXT_SCHEMA).withColumn(
        "n_chars", length("text").cast("long")
    )


def _find_large_hosts(pages: DataFrame, lane_pages: int) -> DataFrame:
    """Find hosts that need multiple ``lanes``. Lane size scales with the corpus to bound the result."""
    host_counts = materialise(pages.groupBy("host").count(), "hosts")
    total_pages = host_counts.agg(F.sum("count")).first()[0] or 0
    lane_pages = max(lane_pages, math.ceil(total_pages / _MAX_LARGE_HOSTS))
    large_hosts = host_counts.where(col("count") > lane_pages)
    return large_hosts.select("host", ceil(col("count") / lane_pages).alias("lanes"))


def _constants(cohorts: DataFrame) -> DataFrame:
    """Return each cohort's ``name`` with its host-wide template blocks as ``constants``."""
    blocks = cohorts.select("name", inline("blocks")).join(
        _map_host_slots(cohorts), "slot"
    )
    article_count = count_distinct("story")
    slot_counts = blocks.groupBy("host_slot").agg(article_count.alias("filled"))
    template_blocks = (
        blocks.groupBy("host_slot", "digest")
        .agg(article_count.alias("pages"))
        .where(col("pages") >= TEMPLATE_PAGES)
        .join(slot_counts, "host_slot")
        .where(col("pages") >= TEMPLATE_SHARE * col("filled"))
    )
    by_cohort = blocks.join(template_blocks, ["host_slot", "digest"]).groupBy("name")
    return by_cohort.agg(
        collect_set(struct("slot", "digest", "pages")).alias("constants")
    )


def _map_host_slots(wrappers: DataFrame) -> DataFrame:
    """Map each wrapper ``slot`` to its ``host_slot`` in the host's merged wrapper."""
    grouped = wrappers.select(
        "host",
        floor(col("lane") / _MERGED_LANES).alias("lane"),
        ceil(col("lanes") / _MERGED_LANES).alias("lanes"),
        "name",
        "outline",
    )
    ordered = grouped.repartition("host", "lane").sortWithinPartitions(
        "host", "lane", "name"
    )
    merged = materialise(
        _map_rows(ordered, _merged, _MERGED_WRAPPER_SCHEMA), "wrappers"
    )
    slot_mapping = merged.select(inline("moves"))
    pending = merged.where(col("lanes") > 1)
    if pending.isEmpty():
        return slot_mapping
    resolved = slot_mapping.join(
        _map_host_slots(pending).toDF("host_slot", "last"), "host_slot", "left"
    )
    return resolved.select("slot", coalesce("last", "host_slot").alias("host_slot"))


def _map_rows(
    df: DataFrame, func: Callable[[Rows], Iterator[list]], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to each partition's rows. It must yield lists of tuples matching ``schema_ddl``."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_partition(batches: Batches) -> Batches:
        rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        output_batches = (
            pa.record_batch(list(zip(*records, strict=True)), schema=schema)
            for records in func(rows)
        )
        return coalesce_batches(output_batches, _OUTPUT_BYTES)

    return df.mapInArrow(map_partition, schema_ddl)


def _parse_pages(batches: Batches) -> Batches:
    for batch in split_batches(batches, "html"):
        htmls = list(to_python_strings(batch["html"]))
        trees = [_serialise_trees([page_tree(html)]) for html in htmls]
        keys = batch.select(["host", "page_id", "url"])
        with_lengths = keys.append_column(
            "chars", pa.array(map(len, htmls), pa.int64())
        )
        yield with_lengths.append_column("tree", pa.array(trees, pa.binary()))


def _align_pages(pages: Rows, size: int) -> Iterator[list]:
    for (host, lane, num_lanes), group in groupby(
        pages, itemgetter("host", "lane", "lanes")
    ):
        for cohort_index, cohort in enumerate(_split_into_cohorts(group, size)):
            page_ids, urls = (
                [page[key] for page in cohort] for key in ("page_id", "url")
            )
            trees = [
                tree for page in cohort for tree in _deserialise_trees(page["tree"])
            ]
            name = f"{host}/{lane}/{cohort_index}"
            wrapper = Wrapper(name, trees)
            outline = pickle.dumps(wrapper.outline())
            blocks = wrapper.blocks()
            yield [
                (
                    host,
                    lane,
                    num_lanes,
                    name,
                    outline,
                    page_ids,
                    urls,
                    _serialise_trees(trees),
                    blocks,
                )
            ]


def _merged(wrappers: Rows) -> Iterator[list]:
    for (host, lane, num_lanes), group in groupby(
        wrappers, itemgetter("host", "lane", "lanes")
    ):
        name = f"{host}/{lane} of {num_lanes}"
        outline, slot_mapping = merge_outlines(
            name, (pickle.loads(row["outline"]) for row in group)
        )
        yield [(host, lane, num_lanes, name, pickle.dumps(outline), slot_mapping)]


def _extract_cohort_texts(cohorts: Rows) -> Iterator[list]:
    for cohort in cohorts:
        template_counts = {
            (block["slot"], block["digest"]): block["pages"]
            for block in cohort["constants"] or ()
        }
        texts = Wrapper(cohort["name"], _deserialise_trees(cohort["trees"])).read(
            template_counts
        )
        yield list(zip(cohort["page_ids"], cohort["urls"], texts, strict=True))


def _split_into_cohorts(pages: Iterable[dict], size: int) -> Iterator[list[dict]]:
    """Yield cohorts of ``size`` pages, or fewer if pages are large. The last includes the remainder."""
    buffer: list[dict] = []
    for page in pages:
        buffer.append(page)
        if (
            len(buffer) >= 2 * size
            or sum(row["chars"] for row in buffer) > 2 * _COHORT_CHARS
        ):
            midpoint = math.ceil(len(buffer) / 2)
            yield buffer[:midpoint]
            buffer = buffer[midpoint:]
    if buffer:
        yield buffer


def _serialise_trees(trees: list[Node]) -> bytes:
    return zlib.compress(pickle.dumps(list(map(_node_to_tuple, trees))))


def _deserialise_trees(data: bytes) -> list[Node]:
    return list(map(_node_from_tuple, pickle.loads(zlib.decompress(data))))


def _node_to_tuple(node: Node) -> tuple:
    """Convert a tree to built-in types so that workers can unpickle it without this package."""
    if node.tag == TEXT_TAG:
        return node.text, node.link_chars
    return (
        node.tag,
        node.names,
        node.marks,
        node.is_entry,
        list(map(_node_to_tuple, node.children)),
    )


def _node_from_tuple(plain: tuple) -> Node:
    if len(plain) == 2:
        return Node(TEXT_TAG, text=plain[0], link_chars=plain[1])
    tag, names, marks, is_entry, children = plain
    return Node(
        tag,
        names,
        marks,
        is_entry=is_entry,
        children=list(map(_node_from_tuple, children)),
    )
