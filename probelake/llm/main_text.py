"""Main-content extraction from web pages using per-host wrapper induction.

The shapes (DOM structures) of a host's pages are aligned by simple tree matching and merged into
one template, whose nodes are *slots*. Text that appears in the same slot on most pages is constant
and treated as boilerplate. Among the varying slots, the region with the most text of its own is the
content. Menus, adverts and comments also vary, and are detected by markup, links or repetition.

Each page is parsed once. Trees are aligned once per *layout* (a host and shape pair), not per page.
"""

import json
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_join,
    arrow_udf,
    col,
    collect_list,
    count,
    desc,
    flatten,
    get,
    inline,
    length,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from probelake.llm import html_trees
from probelake.llm.arrays import split_text_batches
from probelake.llm.corpus import broadcast_if_small, read_corpus, sanitize_text
from probelake.llm.html_regions import SlotStats, find_content_nodes
from probelake.llm.html_trees import Node
from probelake.llm.workspace import Workspace, workspace

# Templates are pruned to their most common nodes. Pruned nodes still get slots, identified by path.
MAX_TEMPLATE_NODES = 2000

# Pre-merge each host's layouts in this many groups to handle skew: one host may have most of them.
PARTITIONS_PER_HOST = 64

# Weight of varying text relative to constant text. Constant text must still be selected on a host
# whose pages are duplicates of one article.
VARYING_WEIGHT = 10

_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
_TEXT_BLOCK_TYPE = pa.struct(
    {"node": pa.int32(), "text": pa.string(), "linked": pa.int32()}
)
_SLOT_ASSIGNMENT_TYPE = pa.struct({"slot": pa.int64(), "is_repeated": pa.bool_()})


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for pages in split_text_batches(batches):
        shapes, blocks = zip(*map(html_trees.parse_page, pages["text"].to_pylist()))
        parsed = pages.drop_columns("text").append_column(
            "shape", [*map(json.dumps, shapes)]
        )
        yield parsed.append_column(
            "blocks", pa.array(blocks, pa.list_(_TEXT_BLOCK_TYPE))
        )


def _merge_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (host, _), rows in groupby(_rows(batches), itemgetter("host", "part")):
        template = None
        for row in rows:
            tree = Node.of(json.loads(row["shape"]), row["pages"])
            template = (
                html_trees.merge_into_template(template, tree) if template else tree
            )
            template = html_trees.prune_template(template, MAX_TEMPLATE_NODES)
        yield pa.record_batch({"host": [host], "shape": [json.dumps(template)]})


def _build_host_templates(layouts: DataFrame) -> DataFrame:
    """Merge each host's shapes into one template, starting from the most common."""

    def merge(shapes: DataFrame, salt: Column) -> DataFrame:
        partitioned = shapes.withColumn("part", salt).repartition("host", "part")
        sorted_shapes = partitioned.sortWithinPartitions(
            "host", "part", desc("pages"), "shape"
        )
        return sorted_shapes.mapInArrow(_merge_shapes, "host long, shape string")

    partial_templates = merge(layouts, pmod("layout", lit(PARTITIONS_PER_HOST)))
    return merge(partial_templates.withColumn("pages", lit(1)), lit(0)).toDF(
        "host", "template"
    )


def _deserialize_trees(json_trees: pa.Array) -> Iterator[Node]:
    """Yield a tree per JSON string, parsing consecutive duplicates (e.g. host templates) once."""
    for tree_json, duplicates in groupby(json_trees.to_pylist()):
        tree = Node.of(json.loads(tree_json))
        yield from (tree for _ in duplicates)


def _align_to_templates(shapes: pa.Array, templates: pa.Array) -> pa.Array:
    def align_shape(shape: Node, template: Node) -> list[tuple[int, bool]]:
        nodes = list(template.walk())
        slots = html_trees.assign_slots(shape, template)
        return [
            (slot, (node if slot < 0 else nodes[slot]).is_repeated)
            for slot, node in zip(slots, shape.walk())
        ]

    return pa.array(
        map(align_shape, _deserialize_trees(shapes), _deserialize_trees(templates)),
        pa.list_(_SLOT_ASSIGNMENT_TYPE),
    )


def _select_content_nodes(shapes: pa.Array, fillings: pa.Array) -> pa.Array:
    def select_nodes(shape: Node, slot_stats: pa.ListScalar) -> list[int]:
        fields = (
            slot_stats.values.field(name).to_pylist() for name in SlotStats._fields
        )
        return find_content_nodes(shape, list(map(SlotStats, *fields)))

    return pa.array(
        map(select_nodes, _deserialize_trees(shapes), fillings), pa.list_(pa.int32())
    )


def _hash_slot_text(block: Column) -> Column:
    """Hash a block's slot and text together."""
    return xxhash64(col("slots")[block["node"]], block["text"])


def _aggregate_slot_stats(parsed: DataFrame, aligned: DataFrame) -> DataFrame:
    """Compute weighted distinct text lengths, ``constants`` and ``is_repeated`` per host slot."""

    def measure_block(block: Column) -> Column:
        return struct(
            _hash_slot_text(block).alias("filling"),
            col("slots")[block["node"]].alias("slot"),
            (length(block["text"]) - block["linked"]).alias("plain"),
            block["linked"].alias("linked"),
        )

    lookup = broadcast_if_small(
        aligned.selectExpr("layout", "places.slot AS slots", "host_pages")
    )
    pages = parsed.join(lookup, "layout")
    blocks = inline(array_distinct(transform("blocks", measure_block)))
    block_stats = pages.select("host", "host_pages", blocks)
    block_stats = block_stats.groupBy(*block_stats.columns).count()
    is_constant = col("count") >= col("host_pages") / 2 + 1
    weight = when(is_constant, 1).otherwise(VARYING_WEIGHT)
    text_stats = block_stats.groupBy("host", "slot").agg(
        F.sum(weight * col("plain")).alias("plain"),
        F.sum(weight * col("linked")).alias("linked"),
        collect_list(when(is_constant, col("filling"))).alias("constants"),
    )
    slots = aligned.select("host", inline("places")).groupBy("host", "slot")
    slots = slots.agg(F.max("is_repeated").alias("is_repeated"))
    return slots.join(text_stats, ["host", "slot"], "left").fillna(
        0, ["plain", "linked"]
    )


def _induce_wrappers(parsed: DataFrame, work: Workspace) -> DataFrame:
    """Build a wrapper per layout: node ``slots``, ``content`` nodes and host ``constants``."""
    layouts = parsed.groupBy("host", "layout", "shape").agg(count("*").alias("pages"))
    layouts = work.stage(layouts)
    page_counts = layouts.groupBy("host").agg(F.sum("pages").alias("host_pages"))
    hosts = work.stage(_build_host_templates(layouts).join(page_counts, "host"))
    align_udf = arrow_udf(
        _align_to_templates, "array<struct<slot: long, is_repeated: boolean>>"
    )
    aligned = layouts.join(hosts, "host").withColumn(
        "places", align_udf("shape", "template")
    )
    aligned = work.stage(aligned.drop("template"))
    slot_stats = work.stage(_aggregate_slot_stats(parsed, aligned))
    # The number of slots per host is unbounded, so join each layout to its own slots only.
    nodes = aligned.select(
        "host", "layout", posexplode("places.slot").alias("node", "slot")
    )
    nodes = nodes.join(
        broadcast_if_small(slot_stats.drop("constants")), ["host", "slot"]
    )
    sorted_stats = sort_array(collect_list(struct("node", *SlotStats._fields)))
    layout_stats = aligned.join(
        nodes.groupBy("layout").agg(sorted_stats.alias("texts")), "layout"
    )
    content = arrow_udf(_select_content_nodes, "array<int>")("shape", "texts").alias(
        "content"
    )
    wrappers = layout_stats.select(
        "host", "layout", col("places.slot").alias("slots"), content
    )
    # Constants occur on over half of a host's pages, so this list is bounded by twice the average
    # number of blocks per page.
    constants = slot_stats.groupBy("host").agg(
        flatten(collect_list("constants")).alias("constants")
    )
    return wrappers.join(constants, "host").drop("host")


def _extract_article_text() -> Column:
    """Extract a page's article text by applying its layout's wrapper."""

    def is_varying(block: Column) -> Column:
        return ~array_contains("constants", _hash_slot_text(block))

    def add_signed_length(acc: Column, block: Column) -> Column:
        size = when(
            block["node"] == get("content", 0), length(block["text"])
        ).otherwise(0)
        return acc + when(is_varying(block), size).otherwise(-size)

    def concat_text(blocks: Column) -> Column:
        return array_join(blocks["text"], " ")

    content = F.filter("blocks", lambda block: array_contains("content", block["node"]))
    # If even the main slot is mostly constant, the article itself is duplicated across the host.
    is_duplicate = aggregate("blocks", lit(0), add_signed_length) < 0
    return when(is_duplicate, concat_text(content)).otherwise(
        concat_text(F.filter(content, is_varying))
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and article ``text``, parsed from its full ``html``.

    Character references are decoded, whitespace is collapsed, and blocks are concatenated in page
    order. Null or empty HTML, or a page without an article, yields empty text. The only page on a
    host has no constants, so extraction relies on its own text. Pages without a URL are grouped as
    one host. Each input row, including duplicates, yields one row, and other columns are ignored.
    """
    spark = pages.sparkSession
    host = xxhash64(regexp_extract(lower(trim("url")), _HOST_PATTERN, 1)).alias("host")
    raw = pages.select("page_id", "url", host, sanitize_text("html").alias("text"))
    schema = raw.drop("text").schema.toDDL()
    schema += (
        ", shape string, blocks array<struct<node: int, text: string, linked: int>>"
    )
    parsed = raw.mapInArrow(_parse_pages, schema).withColumn(
        "layout", xxhash64("host", "shape")
    )
    # The result reads from these two staged tables, so they must outlive this call.
    output_workspace = Workspace(spark, "pages")
    parsed = output_workspace.stage(parsed)
    with workspace(spark, "wrappers") as work:
        wrappers = output_workspace.stage(_induce_wrappers(parsed, work))
    pages_with_wrappers = parsed.join(broadcast_if_small(wrappers), "layout")
    return pages_with_wrappers.select(
        "page_id", "url", _extract_article_text().alias("text")
    )


def extract_page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of every page, with its length in code points."""
    articles = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("long"))
