"""Named corpus queries. Each applies one operator to a full table using the production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    explode,
    length,
    lit,
    regexp_replace,
    sha2,
    translate,
    trim,
    when,
)

from mastwatch.llm import settings
from mastwatch.llm.alignment import align_tokenizers
from mastwatch.llm.caps import find_near_duplicate_vectors
from mastwatch.llm.extraction import (
    extract_text,
    fit_extractor,
    generate_synthetic_pages,
)
from mastwatch.llm.frames import settle
from mastwatch.llm.jaccard import near_duplicates
from mastwatch.llm.mixing import mix_sources
from mastwatch.llm.neighbours import nearest_neighbours
from mastwatch.llm.packing import pack_documents
from mastwatch.llm.quality import fit_quality_model, score_quality
from mastwatch.llm.settings import (
    held_out,
    read_table,
    read_training_labels,
    load_word_encoder,
)
from mastwatch.llm.substrings import remove_duplicate_substrings
from mastwatch.llm.topk import exact_top_k
from mastwatch.llm.toxicity import (
    fit_toxicity_chain,
    sample_labelled_documents,
    score_toxicity,
    add_learned_categories,
)
from mastwatch.llm.urls import (
    BLOCK,
    extract_host_links,
    extract_host,
    compute_host_scores,
    classify_urls,
    label_seed_hosts,
)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being good prose, using a model trained without the `held_out` labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(
        docs, fit_quality_model(docs, read_training_labels(spark, data_dir))
    )
    predicted = (col("score") >= settings.QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token training sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), load_word_encoder()
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a corpus-sized mix with cyclic source weights 1, 2, 3."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"), settings.MIX_CONFIG)
    quota = col("quotas")[0]
    return mixed.select(
        "doc_id",
        "size",
        quota["source_size"].alias("source_size"),
        quota["target"].alias("target"),
        (col("size") * col("copies")).alias("taken"),
        "source",
        "copies",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score overall and per-category toxicity, using a classifier chain trained without the `held_out` labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    sample = settle(
        sample_labelled_documents(docs, read_training_labels(spark, data_dir))
    )
    examples = add_learned_categories(sample, settings.TOXICITY_CATEGORIES)
    scored = score_toxicity(
        docs, fit_toxicity_chain(examples, [*settings.TOXICITY_CATEGORIES, "toxic"])
    )
    score = col("toxicity.toxic")
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        score.alias("score"),
        (score > settings.TOXICITY_THRESHOLD).alias("toxic"),
        *(
            col("toxicity")[category].alias(f"{category}_score")
            for category in settings.TOXICITY_CATEGORIES
        ),
    )


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using 5-word shingles and Jaccard similarity >= 0.8."""
    return near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that fall in a duplicated 35-word window, and hash the remaining words."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        settings.REPEAT_WINDOW,
    )
    normalised_text = translate(coalesce("text", lit("")), "\t\n\x0b\f\r", "     ")
    digest = sha2(trim(regexp_replace(normalised_text, "  +", " ")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content, removing boilerplate such as menus, adverts, comments and markup."""
    pages = extract_text(
        read_table(spark, data_dir, "pages"),
        fit_extractor(generate_synthetic_pages(spark)),
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every 20th vector, excluding the vector itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by the longest matching rule, falling back to its host's link-based scores."""
    pages = read_table(spark, data_dir, "pages")
    links = settle(extract_host_links(pages))
    hosts = pages.select(extract_host(col("url")).alias("host")).union(
        links.select("target")
    )
    blocklist = (
        spark.range(1)
        .select(explode(lit(list(settings.BLOCKED_HOSTS))), lit(BLOCK))
        .toDF("host", "verdict")
    )
    scores = compute_host_scores(
        links, label_seed_hosts(hosts, settings.URL_RULES, blocklist)
    )
    return classify_urls(pages, settings.URL_RULES, scores).select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def vector_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors (cosine similarity >= 0.93) within each label, and flag the one to keep."""
    clustered = find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), cosine=0.93, within="label"
    )
    return clustered.select("vec_id", "n_links", "component_id", "kept")


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score how common its links are in the corpus."""
    aligned = align_tokenizers(
        read_table(spark, data_dir, "documents"), settings.load_tokenizer_pair()
    ).documents
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def top_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 100th vector, return the top 10 other vectors by inner product, quantised in steps of 1/1024."""
    vectors = read_table(spark, data_dir, "embeddings")
    return exact_top_k(
        vectors.filter(col("vec_id") % 100 == 0), vectors, k=10, scale=1024
    )
