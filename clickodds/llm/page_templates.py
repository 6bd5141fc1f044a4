"""Extract the main text of web pages by inferring host templates (Arasu and Garcia-Molina 2003).

Tokens are block-level tags and text blocks, distinguished by DOM path. Tokens with the same count
on every page of a host form an equivalence class. A class is valid if it is frequent, contains
markup, and is consistently ordered and properly nested on every page. The valid classes form the
template: their texts are the host's fixed text, and their elements are slots for per-page content.
An invalid class is split into its elements, whose start and end tags always form a valid class.

Occurrence vectors are compared by sums of hashes, and pages are validated independently, so a
host's pages never have to be collected into a single task.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickodds.llm.batches import Columns, map_batches
from clickodds.llm.html_blocks import Page
from clickodds.llm.page_slots import Slot, select_main_blocks
from clickodds.operators.skew import join_lookups, join_skewed
from clickodds.sources.scratch import materialize

HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
SLOT_FIELDS = ("fewest", "most", "prose", "variety")
PARSED_SCHEMA = (
    "host string, page_id bigint, order array<bigint>, "
    "tokens array<struct<token: bigint, count: int, path: bigint, chars: int, link_chars: int>>"
)


@dataclass(frozen=True)
class SupportThresholds:
    """Minimum support for a frequent class: ``min_pages`` pages and ``min_share`` of the host's pages.

    The share limits a template to ``1 / min_share`` times the token count of an average page.
    """

    min_pages: int = 4
    min_share: float = 0.1


def extract_main_text(
    pages: DataFrame, support: SupportThresholds = SupportThresholds()
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` extracted from each row's ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    separated by a blank line. Pages with no article, or with null or empty ``html``, get an empty
    text. Pages with no host, or whose host has too few pages, have no template and are extracted
    from their own markup alone. Duplicate rows are preserved.
    """
    pages_with_host = _with_hosts(pages)
    template_lookup = {("host",): infer_templates(pages, support)}
    pages_with_template = join_lookups(pages_with_host, template_lookup).drop("host")
    return map_batches(
        pages_with_template, _extract_batch, "page_id bigint, url string, text string"
    )


def infer_templates(
    pages: DataFrame, support: SupportThresholds = SupportThresholds()
) -> DataFrame:
    """Return the ``fixed`` text tokens, slot ``paths`` and slot statistics for each ``host``."""
    pages_with_host = _with_hosts(pages).filter("host IS NOT NULL").drop("url")
    parsed = materialize(map_batches(pages_with_host, _token_rows, PARSED_SCHEMA))
    hash_cols = "page_id", "count"
    token_stats = materialize(
        parsed.select("host", "page_id", F.inline("tokens"))
        .groupBy("host", "path", "token")
        .agg(
            F.xxhash64(
                F.sum(F.hash(*hash_cols)), F.bit_xor(F.xxhash64(*hash_cols))
            ).alias("class"),
            F.count("*").alias("pages"),
            F.sum("count").alias("total"),
            F.min("count").alias("fewest"),
            F.max("count").alias("most"),
            F.max("chars").alias("chars"),
            F.max("link_chars").alias("link_chars"),
        )
    )
    frequent_tokens = _frequent_classes(token_stats, parsed, support)
    is_element = F.col("token") == F.col("path")
    checked_tokens = frequent_tokens.join(
        _valid_classes(parsed, frequent_tokens), ["host", "class"], "left"
    )
    valid_tokens = checked_tokens.filter(F.col("is_valid") | is_element)

    path_stats = token_stats.groupBy("host", "path").agg(
        F.sum("chars").alias("distinct_chars"),
        F.sum("link_chars").alias("linked_chars"),
        F.sum(F.col("chars") * F.col("total")).alias("all_chars"),
    )
    slot = F.struct(
        "path",
        "fewest",
        "most",
        ((F.col("distinct_chars") - F.col("linked_chars")) / F.col("pages")).alias(
            "prose"
        ),
        (F.col("distinct_chars") / F.greatest("all_chars", F.lit(1))).alias("variety"),
    )
    return materialize(
        valid_tokens.join(path_stats, ["host", "path"])
        .groupBy("host")
        .agg(
            F.collect_list(F.when(~is_element, F.col("token"))).alias("fixed"),
            F.collect_list(F.when(is_element, slot)).alias("slots"),
        )
        .select(
            "host",
            "fixed",
            *(F.col(f"slots.{name}") for name in ("path", *SLOT_FIELDS)),
        )
        .withColumnRenamed("path", "paths")
    )


def check_classes(
    page_tokens: Sequence[int], class_by_token: Mapping[int, int]
) -> Iterator[tuple[int, int]]:
    """Yield each class on a page with a hash of its token order, or 0 if it is invalid on that page.

    Every occurrence of a class must have the same token order and lie between two adjacent tokens
    of any enclosing class.
    """
    classified = [
        (token, class_by_token[token & ~1])
        for token in page_tokens
        if token & ~1 in class_by_token
    ]
    members = defaultdict(list)
    for token, class_id in classified:
        members[class_id].append(token)
    cycles = {}
    for class_id, tokens in members.items():
        cycle = list(dict.fromkeys(tokens))
        if tokens == cycle * (len(tokens) // len(cycle)):
            cycles[class_id] = cycle

    stack = []
    for token, class_id in classified:
        if class_id in cycles:
            if token == cycles[class_id][0]:
                stack.append(class_id)
            while stack[-1] != class_id:
                del cycles[stack.pop()]
            if token == cycles[class_id][-1]:
                stack.pop()
    return (
        (class_id, hash(tuple(cycles[class_id])) | 1 if class_id in cycles else 0)
        for class_id in members
    )


def _with_hosts(pages: DataFrame) -> DataFrame:
    url = F.col("url").cast("string")
    return pages.filter(F.col("page_id").isNotNull()).select(
        F.nullif(F.lower(F.regexp_extract(url, HOST_PATTERN, 1)), F.lit("")).alias(
            "host"
        ),
        F.col("page_id").cast("bigint"),
        url,
        F.col("html").cast("string"),
    )


def _frequent_classes(
    token_stats: DataFrame, parsed: DataFrame, support: SupportThresholds
) -> DataFrame:
    """Return the tokens of frequent classes with markup; text alone may be a recurring paragraph."""
    page_counts = parsed.groupBy("host").agg(F.count("*").alias("host_pages"))
    has_markup = F.max(F.col("token") == F.col("path")).over(
        Window.partitionBy("host", "class")
    )
    return materialize(
        join_skewed(
            token_stats.filter(F.col("pages") >= support.min_pages),
            page_counts,
            ["host"],
        )
        .filter(F.col("pages") >= support.min_share * F.col("host_pages"))
        .withColumn("has_markup", has_markup)
        .filter("has_markup")
    )


def _valid_classes(parsed: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    def validate_batch(batch: pa.RecordBatch) -> Columns:
        results = {
            (page["host"], *result)
            for page in batch.to_pylist()
            for result in check_classes(
                page["order"], dict(zip(page["token"], page["class"]))
            )
        }
        return dict(
            zip(("host", "class", "cycle"), zip(*results) if results else ([], [], []))
        )

    classes = materialize(
        frequent_tokens.groupBy("host")
        .agg(F.collect_list(F.struct("token", "class")).alias("members"))
        .select("host", "members.token", "members.class")
    )
    pages = join_lookups(parsed.select("host", "order"), {("host",): classes}).filter(
        "token IS NOT NULL"
    )
    return (
        map_batches(pages, validate_batch, "host string, class bigint, cycle bigint")
        .groupBy("host", "class")
        .agg(F.expr("min(cycle) = max(cycle) AND min(cycle) != 0").alias("is_valid"))
    )


def _token_rows(batch: pa.RecordBatch) -> Columns:
    orders, tokens = [], []
    for page in map(Page, batch["html"].to_pylist()):
        counts = Counter(page.tokens)
        token_attrs = {element.path: (element.path, 0, 0) for element in page.elements}
        token_attrs |= {
            b.token: (b.element.path, len(b.text), b.link_chars) for b in page.blocks
        }
        orders.append(page.tokens)
        tokens.append(
            [(token, counts[token], *attrs) for token, attrs in token_attrs.items()]
        )
    return {
        "host": batch["host"],
        "page_id": batch["page_id"],
        "order": orders,
        "tokens": tokens,
    }


def _extract_batch(batch: pa.RecordBatch) -> Columns:
    texts = []
    for row in batch.to_pylist():
        slots = map(Slot, *(row[name] or () for name in SLOT_FIELDS))
        template = dict(zip(row["paths"] or (), slots))
        blocks = select_main_blocks(
            Page(row["html"]), template, set(row["fixed"] or ())
        )
        texts.append("\n\n".join(block.text for block in blocks))
    return {"page_id": batch["page_id"], "url": batch["url"], "text": texts}
