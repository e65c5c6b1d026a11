"""Named queries that run each corpus operator with its standard settings on a directory of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad

from hoopcast.llm import mixing, quality, simhash
from hoopcast.llm.collocations import top_collocations
from hoopcast.llm.decontamination import find_benchmark_items
from hoopcast.llm.embedding_groups import find_near_duplicate_vectors
from hoopcast.llm.html_text import extract_main_text
from hoopcast.llm.line_runs import drop_repeated_line_runs
from hoopcast.llm.token_files import Order, read_token_files, write_token_files
from hoopcast.llm.toxicity import fit_toxicity_model
from hoopcast.session import scratch_folder, task_count
from hoopcast.sources import files
from hoopcast.sources.tables import read_table, table_path

TOKENIZER_FILE = "byte_bpe_50k.json"

# A table this small is often a single row group, which only one task can read.
_SMALL_TABLE_BYTES = 24 << 20


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest ID in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's mixture position, weighting each source by the square root of its size until exhausted."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.schedule(docs, mixing.shares_from_temperature(docs))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and flagged sentences, holding out 20% of the labels from training."""
    docs = read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
    scored = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    ).score(docs)
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "sentences",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, the smallest ID in its group, and whether that is its own ID."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines seen earlier in the corpus, returning each document's remaining text and removed runs."""
    return drop_repeated_line_runs(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good text and its keep flag, from a model trained without labels."""
    return quality.quality_scores(read_documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and its exact or near-duplicate benchmark matches, with positions."""
    matches = find_benchmark_items(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return matches.select(
        "doc_id", (F.size("matches") > 0).alias("contaminated"), "matches"
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files and return the location and checksum of each document's tokens."""
    return write_and_summarize_tokens(
        read_table(spark, data_dir, "documents"), scratch_folder(spark, "tokens")
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 strongest collocations of two to four words for each language."""
    return top_collocations(read_documents(spark, data_dir), per_language=2_000)


PHRASE_COLLOCATIONS_SQL = r"""
WITH lowered AS (
    SELECT coalesce(lang, 'und') AS lang,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
pieces AS (
    SELECT lang, regexp_extract_all(unnest(string_split_regex(text, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM lowered),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
frequent AS (
    SELECT lang, words[i:i + size - 1] AS part, array_to_string(part, ' ') AS phrase, count(*) AS f
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS i FROM pieces, range(1, 5) AS sizes(size))
    GROUP BY ALL HAVING f >= 30),
fragments AS (
    SELECT lang, part[i:i + size - 1] AS inner_part, max(f) AS longer
    FROM (SELECT *, unnest(range(1, len(part) - size + 2)) AS i FROM frequent, range(2, 4) AS sizes(size))
    WHERE size < len(part) GROUP BY ALL),
weakest AS (
    SELECT cut.lang, cut.part, cut.phrase, cut.f AS a, head.f AS l, tail.f AS r,
           (2000000::HUGEINT * a // (l + r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(part))) AS k FROM frequent) AS cut
    JOIN frequent AS head ON head.lang = cut.lang AND head.part = cut.part[:k]
    JOIN frequent AS tail ON tail.lang = cut.lang AND tail.part = cut.part[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cut.lang, cut.phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest JOIN totals USING (lang)
WHERE NOT EXISTS (
    SELECT 1 FROM fragments WHERE fragments.lang = weakest.lang AND inner_part = part AND 100 * longer >= 80 * a)
QUALIFY rank <= 2000"""


def write_and_summarize_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_dir: str | None = None,
    order: Order = "doc_id",
) -> DataFrame:
    """Write token files to a new folder, then read them back and return a summary row per document.

    The tokenizer is loaded from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(docs, folder, tokenizer_file, order=order)
    return read_token_files(docs.sparkSession, folder).selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) DIV 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
        "file",
        "position",
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if the scan would have too little parallelism."""
    docs = read_table(spark, data_dir, "documents")
    size = files.total_bytes(spark, table_path(data_dir, "documents"))
    n_tasks = task_count(spark, size, fewest=2 << 20, most=_SMALL_TABLE_BYTES)
    return (
        docs.repartition(n_tasks)
        if n_tasks > 1 and size <= _SMALL_TABLE_BYTES
        else docs
    )
