"""Production settings shared by the named queries and the corpus pipeline."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from mastwatch.llm.mixing import MixConfig, cyclic_weights
from mastwatch.llm.tokenizer_pair import ByteLevelBpe, SentencePiece, TokenizerPair
from mastwatch.llm.tokens import TokenEncoder
from mastwatch.llm.urls import ALLOW, BLOCK, UrlRule

QUALITY_THRESHOLD = 0.7
REPEAT_WINDOW = 35
MIN_RUN_WORDS = 12
MIX_CONFIG = MixConfig(cyclic_weights(1, 2, 3), share=1.0, max_epochs=3)
# Assumes a false negative (toxic text kept) costs three times as much as a false positive (clean text dropped).
TOXICITY_THRESHOLD = 0.25
# The labels don't distinguish toxicity categories, so these are learned by clustering, the most frequent first.
TOXICITY_CATEGORIES = ("kind_1", "kind_2", "kind_3")
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
# Known gambling, adult, pharmacy, advertising and spam hosts, used as seeds for the distrust score.
BLOCKED_HOSTS = (
    "ads-track.example.com",
    "adult-x.example.net",
    "casino-win.example.com",
    "cheap-pills.example.com",
    "free-bets.example.com",
    "spam-farm.example.com",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for the holdout set: the 25% of documents whose labels are excluded from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~held_out())


def load_word_encoder(tokenizer_dir: str | None = None) -> TokenEncoder:
    """Load the 49k word-level BPE from `tokenizer_dir` (default: `TOKENIZER_DIR`), with end-of-document id 2."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return TokenEncoder(
        os.path.join(directory, "word_bpe_49k.json"), end_id=2, by_word=True
    )


def load_tokenizer_pair(tokenizer_dir: str | None = None) -> TokenizerPair:
    """Load the 50k byte-level BPE and the 32k SentencePiece model from `tokenizer_dir` (default: `TOKENIZER_DIR`)."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    byte_bpe = ByteLevelBpe(os.path.join(directory, "byte_bpe_50k.json"))
    return TokenizerPair(
        byte_bpe,
        SentencePiece(os.path.join(directory, "piece_bpe_32k.model")),
        by_word=True,
    )
