"""Deduplicate lines across a corpus, by exact match or within an edit distance of one.

Near duplicates are found by a deletion-neighbourhood join (Bocek et al., "Fast Similarity Search in
Large Dictionaries", 2007): two lines within one edit share a variant, where a variant is the line
itself or the line with one character deleted. Only DataFrame operations are used.

Emitting a key per character would produce many times the corpus size, so variants are generated
coarse to fine. A *window* is a substring of a line, and its *context* is a hash of the rest of the
line and the variant's length. An edit inside a window does not change the context, so a window
whose context appears in no other line can be pruned. Lines are first split into halves, halves with
a shared context into short windows, and only short windows with a shared context are expanded into
all their variants. This pruning causes no false negatives at any line length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    expr,
    floor,
    lit,
    ltrim,
    md5,
    posexplode,
    sequence,
    size,
    split,
    sqrt,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from wardflow.llm.frames import (
    pack_row_struct,
    document_key,
    unpack_row_struct,
    text_or_empty,
)
from wardflow.llm.groups import prefiltered_salted_join
from wardflow.operators.unions import concatenate
from wardflow.sources.workspace import materialize

# Each part hashes the rest of its window, so windows longer than this are split in extra passes.
_LONG_WINDOW = 2**16


def remove_repeated_lines(
    documents: DataFrame, max_edits: int = 1, min_chars: int = 1
) -> DataFrame:
    """Remove each line of `text` that is within `max_edits` (0 or 1) of any earlier line.

    Lines are split on line feeds and ordered by `doc_id` (nulls last), then by line number. The
    earlier line may be in the same document and may itself have been removed. Blank lines and lines
    shorter than `min_chars` are always kept. The `exact_repeats` and `near_repeats` columns list
    the zero-based numbers of the removed lines; existing columns with those names are overwritten.

    Every row is returned. Null text stays null, and text with all lines removed becomes empty.
    Rows with the same id and text count as one document and get the same result; rows that share
    only the id are ordered by a hash of their text. Empty input gives an empty result.
    """
    if max_edits not in (0, 1):
        raise ValueError("max_edits must be 0 or 1")
    lines_df = _explode_lines(documents, min_chars)
    duplicate_dfs = [_find_exact_duplicates(lines_df).withColumn("exact", lit(True))]
    if max_edits:
        duplicate_dfs.append(
            _find_near_duplicates(lines_df).withColumn("exact", lit(False))
        )
    doc_duplicates_df = (
        concatenate(*duplicate_dfs)
        .groupBy("place.document")
        .agg(
            expr("sort_array(collect_set(place.number) FILTER (WHERE exact)) AS exact"),
            expr(
                "sort_array(collect_set(place.number) FILTER (WHERE NOT exact)) AS near"
            ),
        )
    )
    packed_df = pack_row_struct(
        documents, document=document_key(), text=col("text").cast("string")
    )
    deduplicated_text = _without_lines(col("text"), concat("exact", "near"))
    empty_array = array().cast("array<int>")
    return unpack_row_struct(
        packed_df.join(
            materialize(doc_duplicates_df).hint("shuffle_hash"), "document", "left"
        ),
        text=when(col("exact").isNull(), col("text")).otherwise(deduplicated_text),
        exact_repeats=coalesce("exact", empty_array),
        near_repeats=coalesce("near", empty_array),
    )


def _explode_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """Return one row per `line` eligible for removal, with its corpus position in `place`."""
    meets_min_length = substring("line", min_chars, 1) != ""
    return (
        documents.select(
            document_key().alias("document"), text_or_empty().alias("text")
        )
        .select("document", posexplode(split("text", "\n")).alias("number", "line"))
        .filter(meets_min_length & (ltrim("line", lit(" \t\r")) != ""))
        .select(struct("document", "number").alias("place"), "line")
    )


def _find_exact_duplicates(lines_df: DataFrame) -> DataFrame:
    """Return the positions of exact duplicate lines, excluding each first occurrence."""
    hashed_df = lines_df.select("place", unhex(md5("line")).alias("digest"))
    groups_df = hashed_df.groupBy("digest").agg(
        expr("min(place) earliest"), expr("count(*) size")
    )
    duplicates_df = prefiltered_salted_join(
        hashed_df, materialize(groups_df.filter("size > 1")), "digest", "place"
    )
    return duplicates_df.filter("place > earliest").select("place")


def _find_near_duplicates(lines_df: DataFrame) -> DataFrame:
    """Return the first position of each distinct line that is one edit from an earlier line.

    A window has `width` characters in the variant, plus one extra character (`spare`) if the
    variant is a deletion. Each line starts as two windows, one with a deletion and one without.
    """
    full_lines_df = lines_df.selectExpr(
        "place", "line AS window", "length(line) AS length"
    ).selectExpr("place", "window", "length", "explode(array(0, 1)) AS spare")
    width = (col("length") - col("spare")).cast("long")
    halves_df = _filter_shared_contexts(
        _split_windows(
            full_lines_df.withColumns({"width": width, "context": width}), lit(2)
        )
    )
    distinct_df = halves_df.groupBy("context", "window", "width", "spare").agg(
        expr("min(place) place")
    )
    windows_df = materialize(distinct_df)
    is_long = col("width") > _LONG_WINDOW
    while not windows_df.filter(is_long).isEmpty():
        windows_df = materialize(
            _filter_shared_contexts(
                _split_windows(windows_df, when(is_long, 16).otherwise(1))
            )
        )
    short_windows_df = _filter_shared_contexts(
        _split_windows(windows_df, floor(sqrt("width")) + 1)
    )
    return _match_variants(_generate_deletion_variants(materialize(short_windows_df)))


def _split_windows(windows_df: DataFrame, num_parts: Column) -> DataFrame:
    """Split each window into parts, hashing the text outside each part into its context."""
    return (
        windows_df.withColumn("parts", num_parts)
        .withColumn("part", expr("explode(sequence(0, parts - 1))"))
        .withColumn("start", expr("int(part * width DIV parts)"))
        .withColumn("end", expr("int((part + 1) * width DIV parts)"))
        .selectExpr(
            "xxhash64(context, part, left(window, start), substr(window, end + spare + 1)) context",
            "substr(window, start + 1, end - start + spare) AS window",
            "bigint(end - start) AS width",
            "spare",
            "place",
        )
    )


def _filter_shared_contexts(windows_df: DataFrame) -> DataFrame:
    """Keep windows whose context has multiple distinct windows, including at least one deletion."""
    contexts_df = windows_df.groupBy("context").agg(
        expr("count(*) AS size"),
        expr(
            "min(xxhash64(window)) < max(xxhash64(window)) AND max(spare) = 1 AS shared"
        ),
    )
    shared_df = materialize(contexts_df.filter("shared").drop("shared"))
    return prefiltered_salted_join(windows_df, shared_df, "context", "place").drop(
        "size"
    )


def _generate_deletion_variants(windows_df: DataFrame) -> DataFrame:
    """Emit a `variant` hash for each 1-based `deleted` position in a window (0 for no deletion)."""
    return windows_df.withColumn(
        "deleted", expr("explode(sequence(spare, int(spare * (width + 1))))")
    ).selectExpr(
        "xxhash64(context, if(deleted = 0, window, overlay(window, '', deleted, 1))) AS variant",
        "deleted",
        "window",
        "place",
    )


def _match_variants(variants_df: DataFrame) -> DataFrame:
    """Compare each line with only the earliest lines sharing a variant, avoiding an all-pairs join.

    Two lines with the same deletion variant are one edit apart if the deleted position is the same.
    An unmodified line is one edit from every line that has it as a deletion variant. The earliest
    line is therefore tracked both per variant and per (variant, position).
    """
    position_key = xxhash64("variant", "deleted")
    variant_key = col("variant")
    no_deletion_key = xxhash64("variant", lit(0))
    earliest_df = (
        variants_df.withColumn("key", explode(array(position_key, variant_key)))
        .groupBy("key")
        .agg(F.min(struct("place", "window")).alias("earliest"))
    )
    join_keys = when(col("deleted") == 0, array(variant_key))
    return (
        variants_df.withColumn(
            "key", explode(join_keys.otherwise(array(position_key, no_deletion_key)))
        )
        .join(earliest_df, "key")
        .filter(
            "earliest.place < place AND levenshtein(window, earliest.window, 1) = 1"
        )
        .select("place")
    )


def _without_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda idx: lines[idx]), "\n")

    # Bind the lines to a lambda variable so the text is split once, however Spark inlines this.
    return transform(array(split(text, "\n")), join_remaining_lines)[0]
