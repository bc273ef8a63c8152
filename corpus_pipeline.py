"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full output
of the previous stage. All stages except the last preserve their input columns, including extra columns of any name.
Every stage handles nulls in any column, duplicate rows and empty input. Long texts are scored, compared, sanitised
and counted without truncation; only the last stage splits them into chunks, all of which are packed.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from skyweave import build_session, publish
from skyweave.llm.jaccard import drop_near_duplicates
from skyweave.llm.mixing import mix_documents
from skyweave.llm.prefix_filter import Similarity
from skyweave.llm.queries import (
    MIXTURE,
    TOXICITY_THRESHOLD,
    pack_documents,
    read_corpus_table,
    train_toxicity_model,
)
from skyweave.llm.sanitising import sanitise
from skyweave.sources.scratch import materialize_and_clean_up


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the documents and labels in ``sf_dir``.

    Null text is scored as an empty string. Duplicate rows are either all kept or all dropped.
    """
    return docs.filter(
        train_toxicity_model(spark, sf_dir).score(spark) < TOXICITY_THRESHOLD
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest ``doc_id`` per cluster linked by 5-word shingle similarity >= 0.8.

    Identical rows are deduplicated too. Rows whose text is null or has no words are always kept.
    """
    return drop_near_duplicates(docs, Similarity(shingle_words=5, threshold=0.8))


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII: addresses, numbers and the terms that disclose them. No rows are dropped; null text stays null.

    ``n_chars`` is recomputed for rows whose text changed.
    """
    sanitised_df = sanitise(docs.select(struct("*").alias("row"), "text"))
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            when(size("spans") > 0, length("text")).otherwise(col("row.n_chars")),
        )
    return sanitised_df.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source weights. Upsampled rows keep their id.

    Null sources are grouped as one source. Documents with no words are emitted exactly once.
    """
    return mix_documents(docs, MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row, including duplicates, into chunks of token ``ids`` and assign each a position in a sequence.

    :func:`skyweave.llm.packing.assemble_sequences` concatenates the chunks into one row per sequence.
    Null text produces only the end-of-text token.
    """
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_copies),
    ("personal_data", remove_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    publish(run(build_session(), options.data_dir), options.output)
