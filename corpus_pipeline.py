"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the corpus directory. All but the last
preserve the input columns. Empty input produces empty output. See the operators' docstrings for
how nulls, ties and duplicate rows are handled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_distinct, size, when, xxhash64

from wardflow.llm.contamination import remove_contaminated
from wardflow.llm.frames import pack_row_struct, unpack_row_struct, valid_utf8_text
from wardflow.llm.jobs import packing_plan, read_corpus_table
from wardflow.llm.languages import UNDETERMINED, train_language_model
from wardflow.llm.near_copies import remove_near_duplicates
from wardflow.llm.repeated_lines import remove_repeated_lines
from wardflow.operators.unions import concatenate
from wardflow.sources.workspace import materialize, scratch

MIN_LANGUAGE_SCORE = 0.5
# Text that none of the language models can compress is treated as an unknown language.
MAX_BITS_PER_BYTE = 8.0


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language models on the `lang` labels and keep documents identified as a known language.

    Texts are hashed into two folds, so identical texts share a fold. Each fold is scored by a model
    trained on the other, which keeps a mislabelled foreign text out of its own training data. A
    language that occurs in only one fold is used to train both models, so rare ones are not lost.

    Null texts and texts with no letters are dropped. Null labels are allowed, but a corpus with no
    labels has no known languages and produces an empty result.
    """
    lang = col("lang").cast("string")
    in_first_fold = xxhash64(valid_utf8_text()) % 2 == 0
    labelled_df = docs.filter(lang.isNotNull() & valid_utf8_text().rlike(r"\p{L}"))
    fold_counts_df = labelled_df.groupBy(lang.alias("lang")).agg(
        count_distinct(in_first_fold).alias("folds")
    )
    is_single_fold_lang = lang.isin(
        [row.lang for row in fold_counts_df.filter("folds = 1").collect()]
    )

    def predict_fold(in_fold: Column) -> DataFrame:
        model = train_language_model(docs.filter(~in_fold | is_single_fold_lang))
        return model.identify(pack_row_struct(docs.filter(in_fold), text=col("text")))

    predictions_df = concatenate(
        predict_fold(in_first_fold), predict_fold(~in_first_fold)
    )
    return unpack_row_struct(
        predictions_df.filter(col("lang_pred") != UNDETERMINED)
        .filter(col("score") >= MIN_LANGUAGE_SCORE)
        .filter(col("bits_per_byte") <= MAX_BITS_PER_BYTE)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become blank.

    If an `n_chars` column exists, it is recomputed for the modified documents.
    """
    deduped_df = remove_repeated_lines(
        pack_row_struct(docs, doc_id=col("doc_id"), text=col("text"))
    )
    is_modified = size(concat("exact_repeats", "near_repeats")) > 0
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    filtered_df = deduped_df.filter(~is_modified | col("text").rlike(r"\S"))
    return unpack_row_struct(
        filtered_df.select(
            when(is_modified, updated_row).otherwise(col("row")).alias("row")
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate group (five-word shingles, Jaccard >= 0.8)."""
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an entire benchmark item or ten consecutive words from one."""
    return remove_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence of at most 1,024 tokens."""
    return packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output to Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch():
            docs = materialize(stage(spark, docs, sf_dir), lasting=True)
    return docs
