"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage takes a session, the previous stage's output and the data directory. All stages but the
last preserve their input columns, whatever their names. Texts are never truncated, and every stage
returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from marketlens.llm.dedup.near import drop_near_duplicates
from marketlens.llm.dedup.repeats import remove_repeated_spans
from marketlens.llm.mixing import mix_documents
from marketlens.llm.quality.classifier import QualityClassifier, is_held_out
from marketlens.llm.queries import BPE_RANKS_FILE
from marketlens.llm.tables import read_corpus_table
from marketlens.llm.tokens.bpe import BytePairCodec
from marketlens.llm.tokens.pretokens import get_tokenizer_path
from marketlens.llm.tokens.vocabulary import Vocabulary
from marketlens.sources.scratch import materialize, release
from marketlens.sources.tables import require_columns


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the line-level classifier, including those with null or wordless text.

    The model is trained on the documents and labels in `sf_dir`, because labels apply to the
    original text, which may have been modified in `docs`. Each row is classified on its text alone,
    even if it is a duplicate or has a null id.
    """
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    classifier = QualityClassifier.train(
        read_corpus_table(spark, sf_dir, "documents"), labels
    )
    return classifier.keep_good(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, and one row per non-null id.

    Uses the operator's default of five-word shingles. The `near_duplicates` job defaults to four;
    pass it `shingle_words=5` to report the same clusters.
    """
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans found in an earlier document, drop emptied documents and recompute `n_chars`.

    Rows with a null id are dropped. For duplicate ids, the row whose text sorts last is kept.
    """
    deduplicated = remove_repeated_spans(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target.

    Ids are preserved. Each row is sampled independently, even if it is a duplicate or has no id.
    """
    require_columns(docs, "The stage's input", "documents", ["source"])
    return mix_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and the SHA-256 digest of the bytes they decode to.

    Null text produces no tokens. Duplicate rows are each encoded.
    """
    codec = BytePairCodec(spark, Vocabulary.load(get_tokenizer_path(BPE_RANKS_FILE)))
    return codec.round_trip(docs).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("minhash_near_dedup", deduplicate_documents),
    ("suffix_array_dedup", deduplicate_passages),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
