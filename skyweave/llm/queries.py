"""Queries that run each operator on a data directory with production settings and return flat, verifiable results.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic) and
``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    transform,
)

from skyweave.llm.jaccard import JaccardJoin
from skyweave.llm.language_model import score_documents
from skyweave.llm.lines import drop_common_lines
from skyweave.llm.mixing import Mixture, plan_mix, cyclic_weights
from skyweave.llm.packing import split_documents, pack
from skyweave.llm.personal_data import KINDS
from skyweave.llm.prefix_filter import Similarity
from skyweave.llm.quality import train_quality
from skyweave.llm.repetition import apply_repetition_rules
from skyweave.llm.sanitising import sanitise
from skyweave.llm.token_files import read_token_files, write_token_files
from skyweave.llm.tokens import Vocabulary
from skyweave.llm.toxicity import ToxicityModel, train_toxicity
from skyweave.llm.vector_search import VectorIndex
from skyweave.sources.scratch import new_scratch_path
from skyweave.sources.tables import table_path

VOCABULARY_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.5
MIXTURE = Mixture(cyclic_weights([3, 1, 2]), total_share=1.5, max_copies=2)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word, symbol and repetition counts for each document, and whether it passes the filters.

    ``base_failed`` flags texts with fewer than 10 words or over 20% of their words in repeats of five or more words.
    The rest are ``kept`` if they are within the limits on repeated-character coverage and longest repeat.
    """
    base_failed = expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return apply_repetition_rules(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & col("kept")).alias("kept"),
        "covered_fraction",
        "longest_repeat",
    )


def pack_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, keep_ids: bool = True
) -> DataFrame:
    """Pack documents into 4096-token sequences (EOS id 1), returning each piece's token ids, CRC-32 and position."""
    vocabulary = Vocabulary.load(
        docs.sparkSession, VOCABULARY_FILE, end_id=1, folder=tokenizer_dir
    )
    pieces = split_documents(docs, vocabulary, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", crc32("ids")
    )
    packed = pack(
        pieces if keep_ids else pieces.drop("ids"),
        SEQUENCE_TOKENS,
        ("doc_id", "piece", "ids_crc32"),
    )
    return packed.selectExpr("* EXCEPT (ids)", "ids") if keep_ids else packed


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run :func:`pack_documents` on the corpus, returning each piece's position and checksum without its token ids."""
    return pack_documents(
        read_corpus_table(spark, data_dir), tokenizer_dir, keep_ids=False
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to compressed token files (EOS id 2), then read them back and summarise each document.

    Without ``output_dir``, the files are written to scratch storage and deleted when the application exits.
    """
    path = output_dir or new_scratch_path(spark)
    vocabulary = Vocabulary.load(spark, VOCABULARY_FILE, end_id=2, folder=tokenizer_dir)
    write_token_files(read_corpus_table(spark, data_dir), path, vocabulary)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model with fold 2 of 4 held out. Labels supply the known positives and the class prior."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name).filter(~in_fold(2, 4))
        for name in ("documents", "labels")
    )
    prior = labels.agg(avg((col("toxic") == 1).cast("int"))).first()[0] or 0.0
    return train_toxicity(docs, labels.filter("toxic = 1"), prior)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score in [0, 1], prediction (score >= 0.3) and held-out flag."""
    score = train_toxicity_model(spark, data_dir).score(spark)
    return _predict_held_out(
        read_corpus_table(spark, data_dir), in_fold(2, 4), score, TOXICITY_THRESHOLD
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, prediction (score >= 0.5) and held-out flag."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(1, 3)
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    return _predict_held_out(
        docs, held_out, train_quality(docs, labels).score(spark), QUALITY_THRESHOLD
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind and all spans modified by sanitisation.

    Spans are formatted as comma-separated ``kind:start:end``. ``base_sha256`` hashes only those of the four ``KINDS``.
    """

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return sanitise(read_corpus_table(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}") for kind in KINDS),
        sha2(format_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 3-word shingle count and its connected component at Jaccard similarity >= 0.9."""
    return JaccardJoin(
        read_corpus_table(spark, data_dir), Similarity(shingle_words=3, threshold=0.9)
    ).components()


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product, excluding self, for each id divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return VectorIndex.build(vectors).search(vectors.filter("vec_id % 20 = 0"), k=20)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count ``taken`` per document for a mix 1.5x the corpus size, with source weights cycling 3, 1, 2."""
    return plan_mix(read_corpus_table(spark, data_dir), MIXTURE).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "rate",
        "copies",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained with fold 2 of 7 held out.

    ``base_score`` is the log10 probability under a unigram baseline with add-one smoothing.
    """
    return score_documents(
        read_corpus_table(spark, data_dir), ~in_fold(2, 7)
    ).selectExpr(
        "doc_id",
        "NOT in_training AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "unigram_score AS base_score",
        "score",
        "perplexity",
    )


def common_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in 10+ documents; return each document's total and dropped line counts and cleaned text hash."""
    cleaned = drop_common_lines(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), min_documents=10
    )
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(nvl(text, ''), 256) AS kept_sha256"
    )


def _predict_held_out(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
