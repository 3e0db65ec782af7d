"""Queries that apply the corpus operators to the tables in a data directory and return a compact result per row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    floor,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    to_json,
    transform,
    when,
)

from tallyloom.llm.boilerplate import remove_boilerplate
from tallyloom.llm.bpe import Vocabulary, encode_texts
from tallyloom.llm.columns import content_hash, text_or_empty
from tallyloom.llm.decontamination import find_leaks, question_and_answer
from tallyloom.llm.licenses import scan_licenses
from tallyloom.llm.personal_data import PII_TYPES, detect_pii
from tallyloom.llm.repeats import remove_duplicate_substrings
from tallyloom.llm.search import is_valid_vector, top_inner_products
from tallyloom.llm.sharding import assign_shards, document_size_bytes
from tallyloom.llm.simhash import find_near_duplicate_groups
from tallyloom.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tallyloom.sources.tables import table_path

SIMHASH_PARAMS = {"shingle_words": 3, "max_distance": 2}
TOXICITY_THRESHOLD = 0.3

# Straightforward DuckDB reference queries, used to verify results in tests.
LICENSE_PHRASES_SQL = r"""
WITH lowered AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM lowered
), runs AS (
    SELECT doc_id, unnest(range(len(words))) AS place,
        unnest(words) AS first, unnest(words[2:]) AS second, unnest(words[3:]) AS third
    FROM split
), hits AS (
    SELECT doc_id, place, CASE
        WHEN first = 'cc' AND second = 'by' THEN 'cc-by'
        WHEN first = 'general' AND second = 'public' AND third = 'license' THEN 'gpl'
        WHEN first = 'all' AND second = 'rights' AND third = 'reserved' THEN 'reserved' END AS label
    FROM runs WHERE label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN hits USING (doc_id)
GROUP BY ALL
"""
NEAREST_EMBEDDINGS_SQL = """
WITH steps AS (
    SELECT vec_id, [floor(256 * value::DOUBLE) FOR value IN embedding] AS vector FROM embeddings
    WHERE len([value FOR value IN embedding IF isfinite(value)]) = len(embedding)
)
SELECT asked.vec_id AS query_id,
    row_number() OVER (PARTITION BY asked.vec_id ORDER BY score DESC, other.vec_id) AS rank, other.vec_id, score
FROM steps asked JOIN steps other ON asked.vec_id <> other.vec_id,
    LATERAL (SELECT list_inner_product(asked.vector, other.vector)::BIGINT AS score)
WHERE asked.vec_id % 50 = 0
QUALIFY rank <= 5
"""
BOILERPLATE_REMOVAL_SQL = """
WITH split AS (
    SELECT doc_id, source, text, string_split(text, chr(10)) AS lines FROM documents
), widespread AS (
    SELECT trim(line, ' ' || chr(9) || chr(13)) AS content FROM (SELECT source, unnest(lines) AS line FROM split)
    GROUP BY content HAVING content <> '' AND count(DISTINCT source) >= 10
), cleaned AS (
    SELECT *, [line FOR line IN lines IF NOT list_contains(banned, trim(line, ' ' || chr(9) || chr(13)))] AS kept
    FROM split, (SELECT coalesce(list(content), []) AS banned FROM widespread)
)
SELECT doc_id, if(text <> '', len(lines), 0) AS n_lines, coalesce(len(lines) - len(kept), 0) AS n_removed_lines,
    if(text IS NOT NULL, coalesce(list_aggregate(kept, 'string_agg', chr(10)), ''), NULL) AS text
FROM cleaned
"""


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory with its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def load_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the benchmark items and split each into a question and an answer."""
    return read(spark, data_dir, "benchmark").withColumns(
        question_and_answer(text_or_empty("text"))
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, maximum match metrics, and leaked benchmark items as JSON."""
    metrics = ["bm25_share", "question_overlap", "answer_overlap"]
    return find_leaks(
        read(spark, data_dir, "documents"), load_benchmark_items(spark, data_dir)
    ).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").alias("n_items"),
        *[
            coalesce(array_max(f"leaks.{name}"), lit(0.0)).alias(name)
            for name in metrics
        ],
        when(size("leaks") > 0, to_json("leaks")).alias("leaks"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of roughly equal byte size, keeping identical texts in the same shard."""
    doc_stats = read(spark, data_dir, "documents").select(
        "doc_id",
        document_size_bytes("text").alias("size"),
        crc32(text_or_empty("text")).alias("text_crc32"),
        content_hash(text_or_empty("text")).alias("copies"),
    )
    return assign_shards(
        doc_stats, 16, size="size", group="copies", order="doc_id"
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics from removing every 200-byte substring that occurs more than once."""
    total_bytes = octet_length(text_or_empty("text")).cast("long")
    removed_bytes = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return remove_duplicate_substrings(
        read(spark, data_dir, "documents"), min_length=200
    ).select(
        "doc_id",
        total_bytes.alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its near-duplicate group (Hamming distance <= 2)."""
    groups = find_near_duplicate_groups(
        read(spark, data_dir, "documents"), **SIMHASH_PARAMS
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a checksum of each document's plain PII findings, plus all spans, including obfuscated ones."""

    def format_findings(findings: Column) -> Column:
        return array_join(
            transform(
                findings,
                lambda finding: concat_ws(
                    ":", finding.kind, finding.start, finding.end
                ),
            ),
            ",",
        )

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter(plain_findings, lambda finding: finding.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plain_findings = F.filter("findings", lambda finding: ~finding.disguised)
    return detect_pii(read(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_findings, PII_TYPES),
        sha2(format_findings(plain_findings), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
        (size("findings") - size(plain_findings)).cast("long").alias("n_disguised"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license mention statistics, mention and notice labels, and highest notice containment."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licenses(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.word").cast("long").alias("first_word"),
        array_max("mentions.word").cast("long").alias("last_word"),
        format_labels(col("mentions.label")).alias("base_labels"),
        format_labels(concat("mentions.label", "notices.label")).alias("labels"),
        coalesce(array_max("notices.containment"), lit(0.0)).alias("score"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with checksums of the token ids and the decoded bytes."""
    return tokenize_documents(read(spark, data_dir, "documents")).drop("ids")


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Tokenize with the default vocabulary, returning `doc_id`, `n_tokens`, `ids_sha256`, `decoded_sha256`, `ids`."""
    encoded = encode_texts(
        docs.select("doc_id", "text"), Vocabulary.load(), checksums=True
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        "decoded_sha256",
        "ids",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 other vectors by inner product for every 50th id, with components quantized to 1/256."""
    valid_embeddings = read(spark, data_dir, "embeddings").filter(
        is_valid_vector(col("embedding"))
    )
    quantized = transform("embedding", lambda value: floor(value.cast("double") * 256))
    vectors = valid_embeddings.select("vec_id", quantized.alias("embedding"))
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the `labels` table, holding out a fixed quarter of the ids for evaluation."""
    return fit_toxicity(
        read(spark, data_dir, "documents"),
        read(spark, data_dir, "labels").filter(~_is_holdout()),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label, and whether it is in the holdout set."""
    return score_toxicity(
        read(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("toxic_passages").alias("n_passages"),
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from each document."""
    cleaned = remove_boilerplate(read(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_removed_lines", "text")


def _is_holdout() -> Column:
    return crc32(text_or_empty("doc_id")) % 4 == 2
