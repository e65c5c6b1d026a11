"""Corpus pipeline from raw documents to token files: quality filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the table directory, and processes the full output of the
previous stage. All but the last return rows of `docs` unchanged, including any extra columns. Every stage returns an
empty result for empty input. Only the mixing stage shuffles all the text data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopcast.llm.decontamination import drop_contaminated
from hoopcast.llm.mixing import MixRule, mix, shares_from_temperature
from hoopcast.llm.quality import drop_low_quality
from hoopcast.llm.queries import write_and_summarize_tokens
from hoopcast.llm.simhash import drop_near_duplicates
from hoopcast.session import ScratchScope, release, scratch_folder
from hoopcast.sources.tables import read_table

# "reweigh" uses every clean document once. "stop" and "repeat" keep the weights fixed by dropping or reusing documents.
MIX_RULE = MixRule(on_exhaustion="reweigh")

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the documents and drop those it rejects, including null and empty texts.

    Long texts are not truncated, a score of exactly 0.5 passes, and duplicate rows are kept or dropped together.
    """
    _set_default_arrow_batch_size(spark)
    return drop_low_quality(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, including identical rows, keeping the row with the smallest ID per group.

    Null IDs sort last, and ties are broken by row hash. Null and empty texts form a single group, and long texts are
    not truncated.
    """
    _set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table, or a window with similarity >= 0.8 to one.

    Null and empty texts never match, long texts are searched in full, and duplicate rows are kept or dropped together.
    """
    _set_default_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, weighting each by the square root of its size until it is exhausted.

    Null counts as a source. Deadline ties are broken by source name, and duplicate rows stay adjacent. Null, empty and
    long texts are reordered like any other and never modified.
    """
    return mix(docs, shares_from_temperature(docs), MIX_RULE)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files in the mixture's order below `spark.checkpoint.dir`, and return where each row lies in them.

    A null or empty text is just the end token, long ones are encoded in full, and repeated rows are all written.
    """
    return write_and_summarize_tokens(
        docs, scratch_folder(spark, "tokens"), order="stored"
    )


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless already configured, since executors hold several copies of each batch."""
    spark.conf.set(_MAX_BATCH_BYTES_KEY, spark.conf.get(_MAX_BATCH_BYTES_KEY, "4m"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_dedup", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet for the next stage to read.

    Extra columns of any name are passed through to the last stage. Empty input returns an empty result.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with ScratchScope(spark) as scope:
            previous_docs, docs = docs, scope.keep(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
