"""Predefined corpus processing jobs that run over the full tables in a dataset directory.

``documents`` has doc_id, text, lang, source and n_chars; ``labels`` has doc_id and toxic for a
subset of the documents; ``embeddings`` has vec_id, embedding and label.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latebird.llm import (
    batches,
    byte_bpe,
    embedding_dedup,
    language_id,
    language_model,
    minhash,
    mixing,
    secret_scan,
    sharding,
    top_k,
    toxicity,
)
from latebird.sources.tables import read_table
from latebird.sources.workspace import store

TRAINING_MIXTURE = mixing.MixtureConfig(weights=(5, 2, 1), budget=1.0, max_repeats=3)
NUM_SHARDS = 40


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count and source target in the training mixture."""
    return mixing.compute_document_usage(
        read_table(spark, sf_dir, "documents"), TRAINING_MIXTURE
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = _read_documents(spark, sf_dir, folds=3, held_out=1)
    model = language_id.fit(docs.filter(~F.col("held_out")))
    predictions = language_id.identify_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's component and number of same-label matches at cosine >= 0.93."""
    return embedding_dedup.near_duplicates(
        read_table(spark, sf_dir, "embeddings"), 0.93
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score document toxicity with a lexicon extended from the labels, holding out a third."""
    docs = _read_documents(spark, sf_dir, folds=3, held_out=1)
    train_labels = read_table(spark, sf_dir, "labels").filter(_fold_id(3) != 1)
    lexicon = toxicity.extend(toxicity.english_lexicon(), docs, train_labels)
    return toxicity.score(docs, lexicon, 0.7).select(
        "doc_id", "held_out", "score", "predicted"
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to one of 40 shards, and report its shard after scaling to 41.

    Record size is the text's byte length plus 16 bytes of framing overhead.
    """
    text = batches.encode_utf8("text")
    records = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 16).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    weights = sharding.uniform_shard_weights(NUM_SHARDS)
    expanded_weights = sharding.uniform_shard_weights(NUM_SHARDS + 1)
    assigned = sharding.assign(
        store(records, "record-sizes"), weights, content="text_crc32"
    )
    return assigned.withColumn(
        "grown_shard", sharding.shard_for_key("doc_id", expanded_weights)
    )


def text_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a word-bigram Jaccard similarity of at least 80%."""
    config = minhash.MinHashConfig(shingle_words=2, percent=80)
    return minhash.near_duplicates(read_table(spark, sf_dir, "documents"), config)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out a seventh of them from training."""
    docs = _read_documents(spark, sf_dir, folds=7, held_out=2)
    model = language_model.train(docs.filter(~F.col("held_out")))
    return language_model.score(docs, model).select(
        "doc_id",
        (_fold_id(7) == 2).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    vocabulary = byte_bpe.Vocabulary.load()
    return byte_bpe.round_trip(
        read_table(spark, sf_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every 100th embedding, find the top 10 other embeddings by quantised inner product."""
    vectors = top_k.quantise(read_table(spark, sf_dir, "embeddings"), 1024)
    return top_k.search(vectors.filter("vec_id % 100 = 0"), vectors, 10)


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of pattern-based matches."""

    def count_spans(kind: str) -> Column:
        spans = F.filter("secrets", lambda span: span["kind"] == kind)
        return F.size(spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    pattern_spans = F.filter("secrets", lambda span: span["kind"] != "random")
    return secret_scan.scan(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def _fold_id(folds: int) -> Column:
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def _read_documents(
    spark: SparkSession, data_dir: str, folds: int, held_out: int
) -> DataFrame:
    return read_table(spark, data_dir, "documents").withColumn(
        "held_out", _fold_id(folds) == held_out
    )


_COMPONENTS_SQL = """
reached(id, other) AS (
    SELECT id, id FROM items
    UNION
    SELECT reached.id, links.b FROM reached JOIN links ON links.a = reached.other
),
components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)
"""

EMBEDDING_DUPLICATES_SQL = f"""
WITH RECURSIVE items AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS v FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM items
    WHERE len(list_filter(v, lambda x: isfinite(x))) = len(v)
      AND len(list_filter(v, lambda x: x <> 0)) > 0
),
links AS (
    SELECT a.id AS a, b.id AS b
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.v) = len(b.v) AND a.id <> b.id
    WHERE list_cosine_similarity(a.v, b.v) >= 0.93
),
{_COMPONENTS_SQL}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id,
       id = component_id AS kept
FROM components
"""

TEXT_DUPLICATES_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
),
items AS (
    SELECT id, CASE WHEN len(w) < 2 THEN w ELSE
        list_distinct(list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1])) END AS s
    FROM split
),
shingles AS (SELECT id, len(s) AS n, unnest(s) AS shingle FROM items),
links AS (
    SELECT a.id AS a, b.id AS b FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.id, b.id, a.n, b.n HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
),
{_COMPONENTS_SQL}
SELECT id AS doc_id, len(s) AS n_shingles, component_id, id = component_id AS kept
FROM items JOIN components USING (id)
"""

NEAREST_EMBEDDINGS_SQL = """
WITH finite AS MATERIALIZED (
    SELECT * FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS v FROM finite
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 100 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 10
"""
