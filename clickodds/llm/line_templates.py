"""Remove boilerplate lines by mining line templates with a fixed-depth parse tree.

As in log parsing (He et al. 2017), tokens containing digits are first masked as wildcards, and a
line's leaf is determined by its token count and leading tokens. The remaining tokens are its
fields. Lines in a leaf are not merged incrementally, which would make the result order-dependent
and force each leaf into a single task. Instead, field values are counted per leaf. Fields about as
frequent as the line's most frequent ones are treated as constants, and the rest as variables.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickodds.llm.batches import (
    Columns,
    count_per_segment,
    expand_runs,
    map_batches,
    counts_to_offsets,
    to_lists,
)
from clickodds.llm.corpus import drop_null_ids, select_texts
from clickodds.llm.words import Words, byte_class, hash_runs, mix64, hash_with_tags
from clickodds.operators.skew import join_skewed
from clickodds.sources.scratch import materialize

DIGIT = byte_class("[0-9]")
WILDCARD = 1


@dataclass(frozen=True)
class TemplateTree:
    """Settings for parsing lines and detecting recurring templates.

    A template's constants must make up at least ``min_constant_share`` of its tokens and number at
    least ``min_constant_tokens``; shorter lines must match exactly after masking numbers. Every
    token after the ``leading_tokens`` is a field, regardless of line length. A field value must
    occur in at least ``min_documents`` distinct lines, and a template in as many distinct texts.
    """

    min_documents: int = 5
    leading_tokens: int = 2
    min_constant_share: float = 0.6
    min_constant_tokens: int = 4


def recurring_lines(docs: DataFrame, tree: TemplateTree = TemplateTree()) -> DataFrame:
    """Find every line whose template recurs across documents.

    Returns ``doc_id``, ``text_key`` (a hash of the document text), ``line`` (zero-based),
    ``template``, the template's ``n_texts``, and ``is_first``, which marks the text with the
    template's smallest doc_id. Identical texts, including duplicate rows, count once and get the
    same result; removing them is left to document deduplication. Blank lines have no template.
    """
    schema = (
        "doc_id bigint, text_key bigint, line int, leaf bigint, shape bigint, needed int, "
        "fields array<int>"
    )
    texts = select_texts(docs).withColumn("text_key", F.xxhash64("text"))
    lines = materialize(map_batches(texts, partial(_parse_lines, tree), schema))
    line_keys = lines.select("doc_id", "text_key", "line", "shape")
    line_templates = materialize(
        join_skewed(
            line_keys, _infer_templates(lines, tree.min_documents), ["shape"], "left"
        ).select(
            "doc_id",
            "text_key",
            "line",
            F.coalesce("template", "shape").alias("template"),
        )
    )
    recurring_templates = materialize(
        line_templates.groupBy("template", "text_key")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("template")
        .agg(
            F.count("*").alias("n_texts"),
            F.min_by("text_key", "doc_id").alias("first_text"),
        )
        .filter(F.col("n_texts") >= tree.min_documents)
    )
    matches = join_skewed(line_templates, recurring_templates, ["template"])
    return matches.withColumn(
        "is_first", F.col("text_key") == F.col("first_text")
    ).drop("first_text")


def drop_recurring_lines(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    keep_first: bool = True,
    drop_emptied: bool = False,
) -> DataFrame:
    """Remove the lines found by ``recurring_lines`` from the texts in ``docs``.

    With ``keep_first``, each template is retained in its first text, so it is never removed from
    the corpus entirely. Rows left with no words are kept unless ``drop_emptied`` is set. Texts
    without recurring lines, including null and empty texts, are unchanged.
    """
    matches = recurring_lines(docs, tree)
    lines_to_drop = (
        (matches.filter(~F.col("is_first")) if keep_first else matches)
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set("line").alias("lines"))
    ).alias("dropped")
    rows = drop_null_ids(docs).select(F.struct("*").alias("row")).alias("doc")
    text = F.col("doc.row.text").cast("string")
    drop_indices = F.col("dropped.lines")
    join_condition = (F.col("doc.row.doc_id") == F.col("dropped.doc_id")) & (
        F.xxhash64(text) == F.col("dropped.text_key")
    )

    def remove_lines(lines: Column) -> Column:
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), drop_indices
        )
        return F.array_join(
            F.transform(keep_indices, lambda index: F.get(lines, index)), "\n"
        )

    # Pass the split text as a lambda argument so it is evaluated once instead of once per line.
    cleaned = F.transform(F.array(F.split(text, "\n")), remove_lines)[0]
    row = F.col("doc.row").withField(
        "text", F.when(drop_indices.isNull(), text).otherwise(cleaned)
    )
    rows = rows.join(lines_to_drop, join_condition, "left").select(
        row.alias("row"), drop_indices
    )
    if drop_emptied:
        rows = rows.filter(F.col("lines").isNull() | F.col("row.text").rlike(r"\S"))
    return rows.select("row.*")


def _parse_lines(tree: TemplateTree, batch: pa.RecordBatch) -> Columns:
    """Hash each line's leaf, fields and shape (its full token sequence after masking numbers)."""
    words = Words(batch["text"])
    text_idx, byte_starts, _ = words.lines()
    line_idx = np.arange(len(text_idx)) - np.searchsorted(text_idx, text_idx)
    offsets = np.append(np.searchsorted(words.starts, byte_starts), len(words))
    counts = np.diff(offsets)

    has_digit = np.zeros(len(words), bool)
    has_digit[
        np.searchsorted(words.stops, np.flatnonzero(words.marks(DIGIT)), "right")
    ] = True
    # Leave mostly numeric lines unmasked: they are data, and the numbers are their content.
    should_mask = 4 * count_per_segment(has_digit, offsets) <= 3 * counts
    tokens = np.where(
        has_digit & np.repeat(should_mask, counts), WILDCARD, words.hashes()
    )

    text_idx, line_idx, starts, counts = (
        arr[counts > 0] for arr in (text_idx, line_idx, offsets[:-1], counts)
    )
    n_leading = np.minimum(counts, tree.leading_tokens)
    field_starts = starts + n_leading
    n_fields = counts - n_leading
    field_line, field_idx = expand_runs(n_fields)
    min_constants = np.maximum(
        np.ceil(counts * tree.min_constant_share), tree.min_constant_tokens
    )
    return {
        "doc_id": batch["doc_id"].take(text_idx),
        "text_key": batch["text_key"].take(text_idx),
        "line": line_idx,
        "leaf": mix64(
            hash_with_tags(hash_runs(tokens, starts, field_starts), counts)
        ).view(np.int64),
        "shape": hash_runs(tokens, starts, starts + counts).view(np.int64),
        "needed": np.maximum(min_constants - n_leading, 1).astype(np.int32),
        "fields": to_lists(
            tokens[field_starts[field_line] + field_idx].astype(np.int32),
            counts_to_offsets(n_fields),
        ),
    }


def _infer_templates(lines: DataFrame, min_variants: int) -> DataFrame:
    """Infer the ``template`` of each ``shape`` that has enough recurring fields."""
    lines = lines.filter("needed < size(fields)").select(
        "leaf", "shape", "needed", "fields"
    )
    leaves = lines.groupBy("leaf").agg(F.count_distinct("shape").alias("variants"))
    candidate_leaves = materialize(
        leaves.filter(F.col("variants") >= min_variants).select("leaf")
    )
    shapes = materialize(join_skewed(lines, candidate_leaves, ["leaf"]).distinct())

    values = shapes.select(
        "*", F.posexplode("fields").alias("place", "content")
    ).select("shape", "needed", F.xxhash64("leaf", "place", "content").alias("value"))
    frequent = materialize(
        values.groupBy("value").count().filter(F.col("count") >= min_variants)
    )
    values_by_frequency = F.sort_array(
        F.collect_list(F.struct("count", "value")), asc=False
    )
    reference_count = F.element_at("values", F.col("needed"))["count"]
    constants = F.filter("values", lambda value: 2 * value["count"] > reference_count)[
        "value"
    ]
    return materialize(
        join_skewed(values, frequent, ["value"])
        .groupBy("shape", "needed")
        .agg(values_by_frequency.alias("values"))
        .filter(F.size("values") >= F.col("needed"))
        .select("shape", F.xxhash64(F.sort_array(constants)).alias("template"))
    )
