"""Five-stage pipeline from raw documents to packed training sequences. Each stage writes a Parquet table.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory. All but the last preserve the columns
of `docs`, which requires only `doc_id`, `text` and `source`. Every stage processes texts of any length without
truncation, and returns an empty DataFrame for empty input.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, posexplode, when, xxhash64

from mastwatch.llm.frames import temp_column_name, row_key
from mastwatch.llm.jaccard import drop_near_duplicates
from mastwatch.llm.mixing import mix_sources
from mastwatch.llm.packing import pack_documents
from mastwatch.llm.quality import fit_quality_model, score_quality
from mastwatch.llm.settings import (
    QUALITY_THRESHOLD,
    MIX_CONFIG,
    REPEAT_WINDOW,
    read_table,
    read_training_labels,
    load_word_encoder,
)
from mastwatch.llm.substrings import remove_duplicate_substrings
from mastwatch.session import build_session, new_output_path

_INPUT_COLUMNS = ("doc_id", "text", "source")
_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out null, blank and low-quality documents. Duplicate rows are kept or dropped together.

    The quality classifier is trained on the labelled documents in the data directory and scores each text in full.
    If either class has no training examples, all non-blank documents are kept.
    """
    model = fit_quality_model(
        read_table(spark, sf_dir, "documents"), read_training_labels(spark, sf_dir)
    )
    non_blank_df = docs.filter(col("text").rlike(_WORD_CHAR_PATTERN))
    score_col = temp_column_name()
    if not model.discriminates:
        return non_blank_df
    return (
        score_quality(non_blank_df, model, name=score_col)
        .filter(col(score_col) >= QUALITY_THRESHOLD)
        .drop(score_col)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id from each cluster of exact and near duplicates.

    Long texts are compared in full. Texts without words are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings at any position in a text, and drop documents that have no words left as a result.

    Duplicate rows match each other. Null and empty texts are kept. `n_chars`, if present, is updated for edited texts.
    """
    deduped_df = remove_duplicate_substrings(_wrapped(docs), REPEAT_WINDOW).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    if "n_chars" in docs.columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(col("n_removed") > 0, text_length).otherwise(
            col("others.n_chars")
        )
        deduped_df = deduped_df.withColumn(
            "others", col("others").withField("n_chars", n_chars)
        )
    return _restore_columns(deduped_df, docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by source weight and return one row per sampled copy, shuffled to spread the copies out.

    Texts are never truncated, and those without words are excluded. Duplicate rows all count and are sampled together.
    """
    sampled_df = mix_sources(_wrapped(docs), MIX_CONFIG).select(
        "*", posexplode("taken_for")
    )
    shuffle_key = xxhash64(row_key("doc_id", "text"), "pos")
    return _restore_columns(
        sampled_df.repartition(shuffle_key).sortWithinPartitions(shuffle_key), docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the segments with their token ids.

    Duplicate rows are separate documents. Null texts are treated as empty, and long texts span multiple sequences.
    """
    return pack_documents(docs, load_word_encoder())


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_path: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing to the new directory `output_path` (by default in shared storage)."""
    output_path = output_path or new_output_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_path}/{name}")
        docs = spark.read.parquet(f"{output_path}/{name}")
    return docs


def _wrapped(docs: DataFrame) -> DataFrame:
    """Nest passthrough columns in an `others` struct so that columns added by operators can't overwrite them."""
    return docs.select(
        *_INPUT_COLUMNS,
        expr(
            f"struct(* EXCEPT ({', '.join(_INPUT_COLUMNS)}), 0 AS {temp_column_name()}) AS others"
        ),
    )


def _restore_columns(wrapped_df: DataFrame, docs: DataFrame) -> DataFrame:
    return wrapped_df.select(
        *(
            name if name in _INPUT_COLUMNS else col("others")[name].alias(name)
            for name in docs.columns
        )
    )


if __name__ == "__main__":
    run(build_session(), *sys.argv[1:3])
