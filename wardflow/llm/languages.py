"""Language identification using prediction by partial matching (PPM).

Spark counts byte contexts per language across the corpus. Each text is scored against every
language's static context tree, and the language with the shortest code length is predicted.

The trees grow with the corpus and are never pruned. The most frequent contexts are shipped to every
task, so nearly all bytes are scored without a shuffle. The remaining contexts stay in a DataFrame
and are cogrouped with the n-grams that may need them. Both paths give the same code lengths.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    inline,
    lit,
    octet_length,
    pmod,
    sha2,
    shiftright,
    struct,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from wardflow.llm.context_trees import Forest, extract_ngrams
from wardflow.llm.frames import (
    pack_row_struct,
    to_list_array,
    apply_text_udf,
    text_slices,
    unpack_row_struct,
    valid_utf8_text,
)
from wardflow.llm.groups import salted_join
from wardflow.operators.joins import lookup_join
from wardflow.sources.workspace import materialize

UNDETERMINED = "und"
# Target number of rows (rare contexts plus unresolved n-grams) per task.
_BRANCH_ROWS = 200_000


@dataclass(frozen=True)
class LanguageModel:
    """PPM counts (`lang`, `key`, `n`), split into `frequent` and optional `rare` contexts."""

    frequent: pa.Table
    rare: DataFrame | None
    order: int

    def forest(self) -> Forest:
        """Build the context trees from the frequent contexts."""
        return Forest.of(self.frequent, self.order, complete=self.rare is None)

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add `lang_pred`, `score` and `bits_per_byte` to each row, based only on its full text.

        `score` is the predicted language's probability under a uniform prior, with ties broken by
        name order. A high `bits_per_byte` indicates that the text is in an unknown language.
        Null texts and texts without letters get `und` with score 0, as do all texts if the model
        is empty. Rows are scored independently, so null ids, duplicate rows and empty tables need
        no special handling. Input columns that share an output column's name are overwritten.
        """
        forest = self.forest()
        min_bits = when(col("has_letter"), array_min("bits"))
        scored = self._coded(documents, forest).withColumn("least", min_bits)
        languages = array(*map(lit, forest.trees)).cast("array<string>")
        predicted_lang = get(languages, expr("int(array_position(bits, least)) - 1"))
        normalizer = expr(
            "aggregate(bits, 0D, (sum, length) -> sum + pow(2, least - length))"
        )
        return unpack_row_struct(
            scored,
            lang_pred=coalesce(predicted_lang, lit(UNDETERMINED)),
            score=coalesce(try_divide(lit(1), normalizer), lit(0.0)),
            bits_per_byte=try_divide("least", "bytes"),
        )

    def _coded(self, documents: DataFrame, forest: Forest) -> DataFrame:
        """Pack each row into a struct and add `bits`, its text's code length per language."""
        rows = pack_row_struct(
            documents,
            bits=apply_text_udf(
                lambda texts: _columns_to_lists(forest.code_lengths(texts)),
                "array<double>",
            ),
            has_letter=valid_utf8_text().rlike(r"\p{L}"),
            bytes=octet_length(valid_utf8_text()),
            digest=_text_digest(),
        )
        if self.rare is None:
            return rows
        rows = salted_join(
            rows, self._open_bits(documents, forest), "digest", "digest", "left"
        )
        total_bits = zip_with(
            "bits", "open_bits", lambda frequent, rare: frequent + rare
        )
        return rows.withColumn("bits", coalesce(total_bits, "bits"))

    def _open_bits(self, documents: DataFrame, forest: Forest) -> DataFrame:
        """Sum the code lengths of n-grams unresolved by `forest`, per distinct text and language."""
        unresolved_ngrams = apply_text_udf(
            forest.open_grams, "array<struct<gram long, n long>>"
        )
        ngrams = materialize(
            documents.select(
                _text_digest().alias("digest"), unresolved_ngrams.alias("grams")
            )
            .filter(F.size("grams") > 0)
            .groupBy("digest")
            .agg(expr("count(*) AS size"), expr("any_value(grams) AS grams"))
            .select("digest", "size", inline("grams"))
        )
        ngram_bits = materialize(
            self._gram_bits(materialize(ngrams.select("gram").distinct()))
        )
        bit_sums = (F.sum(col("n") * col("bits")[i]) for i in range(len(forest.trees)))
        per_digest = lookup_join(ngrams, ngram_bits, ["gram"]).groupBy("digest", "size")
        return materialize(per_digest.agg(array(*bit_sums).alias("open_bits")))

    def _gram_bits(self, ngrams: DataFrame) -> DataFrame:
        """Compute each n-gram's code lengths by cogrouping it with its rare contexts by suffix.

        All rare contexts of an n-gram share a suffix as long as the shortest rare context.
        """
        frequent, order = self.frequent, self.order

        def score_ngrams(unresolved: pa.Table, rare: pa.Table) -> pa.Table:
            counts = (
                pa.concat_tables([frequent, rare.cast(frequent.schema)])
                if rare
                else frequent
            )
            trees = Forest.of(counts, order).trees.values()
            ngram_keys = unresolved["gram"].to_numpy()
            bits = np.array([tree.code_lengths(ngram_keys) for tree in trees])
            return pa.table({"gram": ngram_keys, "bits": _columns_to_lists(bits)})

        min_key, n_rare_rows = self.rare.selectExpr("min(key)", "count(*)").first()
        n_suffixes = 2 ** ((min_key >> 8).bit_length() - 1)
        n_buckets = (n_rare_rows + ngrams.count()) // _BRANCH_ROWS + 1

        def bucket_by_suffix(column: str) -> Column:
            return pmod(xxhash64(shiftright(column, 8) % n_suffixes), lit(n_buckets))

        cogrouped = ngrams.groupBy(bucket_by_suffix("gram")).cogroup(
            self.rare.groupBy(bucket_by_suffix("key"))
        )
        return cogrouped.applyInArrow(score_ngrams, "gram long, bits array<double>")


def train_language_model(
    labelled: DataFrame, order: int = 3, max_frequent_contexts: int = 200_000
) -> LanguageModel:
    """Train a PPM model by counting contexts of up to `order` bytes in each full `text`, by `lang`.

    Rows with no language or text are ignored, and duplicate rows count once per occurrence.
    At most `max_frequent_contexts` contexts, and at least one per language, are shipped to every
    task. This limit bounds their memory use and does not affect the results.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be from 0 to 6")
    contexts = _rank_contexts(materialize(_count_contexts(labelled, order)))
    top_contexts = materialize(
        contexts.orderBy("rank").limit(max_frequent_contexts + 1)
    )
    n_contexts, cutoff = top_contexts.selectExpr("count(*)", "max(rank)").first()
    if n_contexts <= max_frequent_contexts:
        return LanguageModel(_explode_counts(top_contexts).toArrow(), None, order)
    if cutoff.context == 1:
        raise ValueError("sent_contexts must be at least the number of languages")
    is_frequent = col("rank") < struct(
        *(lit(cutoff[name]).alias(name) for name in cutoff.asDict())
    )
    rare = materialize(_explode_counts(contexts.filter(~is_frequent)))
    return LanguageModel(
        _explode_counts(top_contexts.filter(is_frequent)).toArrow(), rare, order
    )


def _count_contexts(labelled: DataFrame, order: int) -> DataFrame:
    """Return the next-byte counts (`bytes`) and their `total` for each `lang` and `context`."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for text_slice in text_slices(texts):
                    ngrams, counts = np.unique(
                        extract_ngrams(texts[text_slice], order)[0], return_counts=True
                    )
                    langs = pa.repeat(lang, len(ngrams))
                    yield pa.record_batch(
                        {"lang": langs, "gram": ngrams.astype(int), "n": counts}
                    )

    ngram = col("gram")
    keys = [
        ngram.bitwiseAND(256**size - 1).bitwiseOR(256**size)
        for size in range(1, order + 2)
    ]
    return (
        labelled.select(col("lang").cast("string"), valid_utf8_text().alias("text"))
        .filter("lang IS NOT NULL")
        .mapInArrow(count_ngrams, "lang string, gram long, n long")
        .select("lang", explode(array(*keys)).alias("key"), "n")
        .groupBy("lang", "key")
        .agg(F.sum("n").alias("n"))
        .groupBy("lang", shiftright("key", 8).alias("context"))
        .agg(F.sum("n").alias("total"), collect_list(struct("key", "n")).alias("bytes"))
    )


def _rank_contexts(contexts: DataFrame) -> DataFrame:
    """Add a `rank`: contexts of up to one byte first, then by peak relative frequency in a language.

    A context is never more frequent than its suffix and has a larger key, so it ranks after it.
    """
    lang_totals = contexts.filter("context = 1").selectExpr(
        "lang", "total AS all_bytes"
    )
    rarity = F.min(expr("-total / all_bytes")).over(Window.partitionBy("context"))
    rank = struct(
        expr("context >= 65536 AS is_long"), rarity.alias("rarity"), "context"
    )
    return lookup_join(contexts, materialize(lang_totals), ["lang"]).withColumn(
        "rank", rank
    )


def _explode_counts(contexts: DataFrame) -> DataFrame:
    return contexts.select("lang", inline("bytes"))


def _text_digest() -> Column:
    return unhex(sha2(valid_utf8_text(), 256))


def _columns_to_lists(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.T.ravel(), np.arange(matrix.shape[1] + 1) * len(matrix))
