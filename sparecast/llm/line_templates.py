"""Boilerplate line removal by template mining with a fixed-depth parse tree.

As in Drain (He et al., 2017), value-like tokens are masked and each line is routed to a leaf by its token count and
leading tokens. Drain then builds a leaf's templates by scanning its lines sequentially. This module derives them from
frequency counts instead, so the result does not depend on row order and no task has to hold a whole leaf in memory:

1. A line that allows k variable tokens is split into k + 1 fields, so a template leaves at least one field unchanged.
   Only lines with a field that is frequent in their leaf become candidates, deduplicated by masked text (``wording``).
2. Candidate tokens are counted by leaf, position and token.
3. A line's template consists of its most frequent tokens: the required number of fixed tokens, plus any ties.
   All other positions are variable, regardless of their location or number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.functions.arithmetic import row_count, has_multiple_values
from sparecast.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    sizes_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from sparecast.llm.tasks import Batches, Columns, map_batches, iter_text_chunks
from sparecast.llm.words import Words
from sparecast.sources.scratch import materialize

# Email addresses, URLs and tokens containing a digit are treated as variable values.
VALUE_PATTERN = r"[0-9@]|://"
WILDCARD = "<*>"

TEXT_KEY = ["document", "digest"]
LINE_KEY = [*TEXT_KEY, "line_no"]
MAX_ID = 2**63 - 1


@dataclass(frozen=True)
class TemplateSettings:
    """Template mining settings. A template is recurring if it appears in at least ``min_documents`` documents.

    A template's fixed tokens include the ``leading_tokens``, cover at least ``fixed_pct`` percent of the line, and
    number at least ``min_fixed_tokens``. With ``keep_first``, the document with the smallest id keeps its lines for
    each template, so one copy of heavily duplicated text is retained.
    """

    min_documents: int = 5
    leading_tokens: int = 2
    fixed_pct: int = 70
    min_fixed_tokens: int = 4
    keep_first: bool = True


def drop_recurring_lines(
    documents: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Remove lines matching a recurring template from each row's ``text`` and count them in ``n_dropped_lines``.

    Lines are delimited by U+000A and may be of any length. Blank lines and null or empty texts are preserved; a text
    whose lines are all removed becomes empty. A line consisting mostly of values, such as a row of numbers, matches
    only lines with identical tokens. Rows with the same id count as one document, and rows with a null id count as one
    document that sorts last. Other columns pass through, but an existing ``n_dropped_lines`` is overwritten. Empty
    input returns an empty DataFrame.
    """
    rows = documents.select(F.struct("*").alias("row"), *_text_key_columns())
    matches = _find_recurring_lines(rows.select(*TEXT_KEY, "row.text"), settings)
    if settings.keep_first:
        matches = matches.where(F.col("document") != F.col("first"))
    dropped_lines = matches.groupBy(*TEXT_KEY).agg(
        F.collect_set("line_no").alias("dropped")
    )
    # Build a hash join on the line numbers to avoid sorting the texts.
    joined = rows.join(dropped_lines.hint("shuffle_hash"), TEXT_KEY, "left")
    with_lines = joined.withColumn(
        "lines", F.when(F.col("dropped").isNotNull(), F.split("row.text", "\n"))
    )
    kept_line_nos = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    text = F.coalesce(
        F.array_join(
            F.transform(kept_line_nos, lambda line_no: F.get("lines", line_no)), "\n"
        ),
        "row.text",
    )
    n_dropped = F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long")
    cleaned_row = (
        F.col("row").withField("text", text).withField("n_dropped_lines", n_dropped)
    )
    return with_lines.select(cleaned_row.alias("row")).select("row.*")


def find_recurring_templates(
    documents: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Return each readable ``template`` that ``drop_recurring_lines`` would remove, with its ``n_documents``.

    Positions where a template's lines differ are shown as ``<*>``. Null and empty texts produce no templates.
    Duplicate rows and null ids are counted as in ``drop_recurring_lines``. Other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    texts = documents.select(*_text_key_columns(), "text")
    matches = _find_recurring_lines(texts, settings).select(
        *LINE_KEY, F.struct("n_documents", "template").alias("found")
    )
    lines = texts.select(
        *TEXT_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    tokens = F.posexplode(F.regexp_extract_all("line", F.lit(r"[^ \t-\r]+"), 0)).alias(
        "place", "token"
    )
    by_position = (
        lines.join(matches.distinct(), LINE_KEY)
        .select("found", tokens)
        .groupBy("found", "place")
    )
    template_tokens = by_position.agg(
        F.when(has_multiple_values("token"), WILDCARD)
        .otherwise(F.min("token"))
        .alias("token")
    )
    template_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "token")))["token"], " "
    )
    return (
        template_tokens.groupBy("found")
        .agg(template_text.alias("template"))
        .select("template", "found.n_documents")
    )


def _text_key_columns() -> list[Column]:
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID))
    return [doc_id.alias("document"), F.xxhash64("text").alias("digest")]


def _find_recurring_lines(texts: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return one row per line with a recurring ``template``, and that template's smallest document id as ``first``."""
    schema = "document long, digest long, line_no int, leaf long, wording long, fields array<int>"
    lines = materialize(
        map_batches(texts, partial(_parse_lines, settings=settings), schema)
    )
    frequent_leaves = _find_frequent_keys(
        lines.withColumn("n_lines", F.lit(1)), ["leaf"], settings
    )
    leaf_lines = materialize(lines.join(frequent_leaves, "leaf", "left_semi"))
    matches = leaf_lines.drop("leaf", "fields").join(
        _build_templates(
            texts, _find_template_candidates(leaf_lines, settings), settings
        ),
        "wording",
    )
    template_stats = matches.groupBy("template").agg(
        F.count_distinct("document").alias("n_documents"),
        F.min("document").alias("first"),
    )
    recurring = materialize(
        template_stats.where(F.col("n_documents") >= settings.min_documents)
    )
    return matches.join(recurring.hint("shuffle_hash"), "template")


def _find_frequent_keys(
    df: DataFrame, keys: list[str], settings: TemplateSettings
) -> DataFrame:
    """Return the keys that have enough lines for a recurring template, with their ``frequency``.

    The result is materialized before it is joined back so that Spark can split skewed keys.
    """
    counts = df.groupBy(*keys).agg(F.sum("n_lines").alias("frequency"))
    return materialize(counts.where(F.col("frequency") >= settings.min_documents)).hint(
        "shuffle_hash"
    )


def _find_template_candidates(
    lines: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Return each ``wording`` that has a frequent field, with its ``n_lines`` and the key of its first line."""
    first_line = F.min(F.struct(*LINE_KEY, "leaf", "fields")).alias("first")
    distinct_lines = materialize(
        lines.groupBy("wording").agg(row_count().alias("n_lines"), first_line)
    )
    fields = distinct_lines.select(
        "wording", "n_lines", "first.leaf", F.explode("first.fields").alias("field")
    )
    frequent_fields = fields.join(
        _find_frequent_keys(fields, ["leaf", "field"], settings),
        ["leaf", "field"],
        "left_semi",
    )
    candidates = distinct_lines.join(
        frequent_fields.select("wording").distinct(), "wording"
    )
    return candidates.select(
        "wording", "n_lines", *(f"first.{name}" for name in LINE_KEY)
    )


def _build_templates(
    texts: DataFrame, candidates: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Return the ``template`` hash of each candidate ``wording`` that has enough frequent tokens."""
    line_refs = F.collect_list(F.struct("wording", "n_lines", "line_no")).alias(
        "wanted"
    )
    joined = texts.join(
        candidates.groupBy(*TEXT_KEY).agg(line_refs).hint("shuffle_hash"), TEXT_KEY
    )
    refs_with_text = F.transform(
        "wanted", lambda line: line.withField("text", F.get("lines", line["line_no"]))
    )
    line_texts = (
        joined.withColumn("lines", F.split("text", "\n"))
        .select(F.inline(refs_with_text))
        .dropDuplicates(["wording"])
    )
    schema = "wording long, n_lines long, n_fixed int, tokens array<long>"
    tokenized = materialize(
        map_batches(
            line_texts, partial(_hash_positional_tokens, settings=settings), schema
        )
    )
    tokens = tokenized.select(
        "wording", "n_lines", "n_fixed", F.explode("tokens").alias("token")
    )
    ranked_tokens = F.sort_array(
        F.collect_list(F.struct("frequency", "token")), asc=False
    ).alias("ranked")
    grouped = tokens.join(
        _find_frequent_keys(tokens, ["token"], settings), "token"
    ).groupBy("wording", "n_fixed")
    with_cutoff = (
        grouped.agg(ranked_tokens)
        .withColumn("least", F.try_element_at("ranked", "n_fixed")["frequency"])
        .dropna()
    )
    fixed_tokens = F.filter(
        "ranked", lambda token: token["frequency"] >= F.col("least")
    )["token"]
    return materialize(
        with_cutoff.select("wording", F.xxhash64(fixed_tokens).alias("template"))
    ).hint("shuffle_hash")


class _TokenizedLines:
    """The non-blank lines of a batch of texts. Each entry of ``tokens`` is a hash of a token and its position."""

    def __init__(self, texts: pa.Array, settings: TemplateSettings):
        words = Words(texts)
        sizes = np.diff(words.line_word_bounds)
        is_value = pc.match_substring_regex(words.distinct, VALUE_PATTERN).to_numpy(
            zero_copy_only=False
        )[words.codes]
        is_maskable = 2 * segment_sums(is_value, words.line_word_bounds) <= sizes
        masked_hashes = np.where(
            is_value & np.repeat(is_maskable, sizes), 0, words.hashes
        )
        self.tokens = mix64(
            masked_hashes + concat_ranges(0, sizes).view(np.uint64) * GOLDEN_GAMMA
        ).view(np.int64)
        self._running = sizes_to_offsets(self.tokens)
        non_blank = np.flatnonzero(sizes)

        self.owners = sizes_to_segment_ids(words.line_counts)[non_blank]
        self.numbers = concat_ranges(0, words.line_counts)[non_blank]
        self.firsts = words.line_word_bounds[non_blank]
        self.sizes = sizes[non_blank]
        self.leading = np.minimum(self.sizes, settings.leading_tokens)
        self.leaves = mix64(self.sizes).view(np.int64) + self.hashes(
            self.firsts, self.firsts + self.leading
        )
        min_fixed = np.maximum(
            -(-self.sizes * settings.fixed_pct // 100), settings.min_fixed_tokens
        )
        self.n_fixed = np.where(
            is_maskable[non_blank], np.minimum(min_fixed, self.sizes), self.sizes
        )

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return one hash per token range ``[start, stop)``."""
        return self._running[stops] - self._running[starts]

    def fields(self) -> pa.Array:
        field_counts = self.sizes - self.n_fixed + 1
        line_idx = sizes_to_segment_ids(field_counts)
        field_idx = concat_ranges(0, field_counts)
        start = (self.firsts + self.leading)[line_idx]
        length = (self.sizes - self.leading)[line_idx]
        hashes = self.hashes(
            *(
                start + length * (field_idx + shift) // field_counts[line_idx]
                for shift in (0, 1)
            )
        )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(field_counts), hashes.astype(np.int32)
        )


def _parse_lines(batches: Batches, settings: TemplateSettings) -> Iterator[Columns]:
    """Yield the parse tree leaf, masked text hash and field hashes of each non-blank line."""
    for chunk in iter_text_chunks(batches):
        lines = _TokenizedLines(chunk["text"], settings)
        yield {
            **{name: chunk[name].take(lines.owners) for name in TEXT_KEY},
            "line_no": lines.numbers,
            "leaf": lines.leaves,
            "wording": lines.hashes(lines.firsts, lines.firsts + lines.sizes),
            "fields": lines.fields(),
        }


def _hash_positional_tokens(
    batches: Batches, settings: TemplateSettings
) -> Iterator[Columns]:
    """For single-line texts, yield the required fixed token count and each token hashed with its leaf and position."""
    for chunk in iter_text_chunks(batches):
        lines = _TokenizedLines(chunk["text"], settings)
        tokens = pa.ListArray.from_arrays(
            sizes_to_offsets(lines.sizes),
            lines.tokens + np.repeat(lines.leaves, lines.sizes),
        )
        yield {
            "wording": chunk["wording"],
            "n_lines": chunk["n_lines"],
            "n_fixed": lines.n_fixed,
            "tokens": tokens,
        }
