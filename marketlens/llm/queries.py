"""Entry points for the corpus jobs. Each applies one operator to a full table in `data_dir`.

Jobs whose full output would be as large as the corpus return digests of it instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, array_join, col, lit, sha2, size

from marketlens.llm.chat import format_conversations
from marketlens.llm.dedup.near import find_near_duplicate_groups
from marketlens.llm.dedup.repeats import find_repeated_spans
from marketlens.llm.dedup.sketches import SimilarityConfig
from marketlens.llm.mixing import MixtureConfig, compute_mixture
from marketlens.llm.quality.classifier import MIN_SCORE, QualityClassifier, is_held_out
from marketlens.llm.quality.rules import apply_quality_rules
from marketlens.llm.search.lexical import LexicalSearch
from marketlens.llm.search.negatives import mine_hard_negatives
from marketlens.llm.search.top_k import InnerProductSearch, quantise
from marketlens.llm.tables import read_corpus_table
from marketlens.llm.tokens.bpe import BytePairCodec
from marketlens.llm.tokens.counts import count_tokens
from marketlens.llm.tokens.piece_model import PieceModel
from marketlens.llm.tokens.pieces import SentencePieceCodec
from marketlens.llm.tokens.pretokens import get_tokenizer_path
from marketlens.llm.tokens.vocabulary import Vocabulary
from marketlens.llm.warc.pages import write_page_archive, read_page_archive
from marketlens.sources.scratch import resolve_job_folder

BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
BPE_TOKENIZER_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 4
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(documents, SimilarityConfig(shingle_words))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text after a minimum-cost repair of its roles."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def top_inner_products(
    spark: SparkSession, data_dir: str, query_every: int = 100
) -> DataFrame:
    """Return the top 10 other embeddings by inner product for every `query_every`-th embedding."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise(col("embedding")).alias("vector"))
    return InnerProductSearch().run(
        vectors.filter(col("vec_id") % query_every == 0), vectors
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, mine rows with other labels that score just below its positives."""
    return mine_hard_negatives(
        read_corpus_table(spark, data_dir, "embeddings", "label")
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    items = read_corpus_table(spark, data_dir, "benchmark")
    return LexicalSearch().run(items, read_corpus_table(spark, data_dir, "documents"))


def page_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, with large duplicates as revisits, and list its records."""
    archive_dir = resolve_job_folder(spark, output_dir)
    write_page_archive(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return read_page_archive(spark, archive_dir).drop("url", "payload")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates an earlier one, with a digest of the rest."""
    spans_df = find_repeated_spans(read_corpus_table(spark, data_dir, "documents"))
    removed_bytes = aggregate(
        "spans", lit(0), lambda acc, span: acc + (span.stop - span.start)
    )
    return spans_df.select(
        "doc_id",
        "n_bytes",
        removed_bytes.cast("bigint").alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the quality rules, with cutoffs calibrated per language."""
    documents = read_corpus_table(spark, data_dir, "documents", "lang")
    results_df = apply_quality_rules(
        documents, read_corpus_table(spark, data_dir, "labels")
    )
    detail_cols = ["n_upper_words", "stratum", "level", "failed_rules"]
    return results_df.select(
        *(name for name in results_df.columns if name not in detail_cols), *detail_cols
    )


def source_mixture(
    spark: SparkSession, data_dir: str, seed: int = MixtureConfig.seed
) -> DataFrame:
    """Compute how many words to sample per document to meet each source's training mix target."""
    return compute_mixture(
        read_corpus_table(spark, data_dir, "documents", "source"),
        MixtureConfig(seed=seed),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a line-level model trained without the held-out labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels")
    classifier = QualityClassifier.train(documents, labels.filter(~is_held_out()))
    scored_df = documents.select(
        "doc_id",
        is_held_out().alias("held_out"),
        classifier.assess()["score"].alias("score"),
    )
    return scored_df.withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Count the bytes and tokens in each document and flag those over the context limit."""
    documents = read_corpus_table(spark, data_dir, "documents")
    counts_df = count_tokens(
        documents, get_tokenizer_path(BPE_TOKENIZER_FILE, tokenizer_dir)
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning digests of both outputs."""
    codec = BytePairCodec(
        spark, Vocabulary.load(get_tokenizer_path(BPE_RANKS_FILE, tokenizer_dir))
    )
    token_ids = col("token_ids")
    return codec.round_trip(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        size(token_ids).cast("bigint").alias("n_tokens"),
        sha2(array_join(token_ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with SentencePiece, returning digests of both outputs."""
    codec = SentencePieceCodec(
        spark,
        PieceModel.load(get_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)),
    )
    token_ids = col("token_ids")
    return codec.round_trip(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        size(token_ids).cast("bigint").alias("n_tokens"),
        sha2(array_join(token_ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
