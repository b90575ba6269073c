"""Queries that run each corpus operator with production settings on a full table in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from market_series.functions.expressions import named_exprs
from market_series.llm import (
    embedding_dedup,
    exact_dedup,
    jaccard_join,
    line_dedup,
    mixing,
    packing,
    pii,
    settings,
    substring_dedup,
    toxicity,
    warc,
)
from market_series.llm.common.inputs import read_table
from market_series.llm.common.staging import materialise, new_staging_path


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return per-document statistics."""
    deduplicated = substring_dedup.remove_repeated_substrings(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_join.find_near_duplicates(read_table(spark, data_dir, "documents"))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches and cluster within its label, at a cosine threshold of 0.93."""
    return embedding_dedup.find_near_duplicates(
        read_table(spark, data_dir, "embeddings")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, holding out a third of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = settings.train_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score(docs, model).selectExpr(
        "doc_id",
        f"{settings.IS_HELD_OUT_SQL} AS held_out",
        "score",
        f"int(score >= {toxicity.TOXICITY_THRESHOLD}D) AS predicted",
        "passages",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of regex-matched PII, plus all detected spans."""
    docs = read_table(spark, data_dir, "documents")
    kind_literals = ", ".join(f"'{kind}'" for kind in pii.PII_KINDS)
    sort_keys = f"array_position(array({kind_literals}), kind), start"
    span_expr = f"struct({sort_keys}, concat_ws(':', kind, start, end) AS span)"
    format_span_agg = (
        "array_join(sort_array(collect_list({}) FILTER (WHERE {})).span, ',')".format
    )
    count_exprs = {
        f"n_{kind}": f"count_if(by_form AND kind = '{kind}')" for kind in pii.PII_KINDS
    }
    spans_by_doc = pii.find_pii(docs).groupBy("doc_id")
    span_aggs = named_exprs(
        base=format_span_agg(span_expr, "by_form"),
        spans=format_span_agg(span_expr, "true"),
    )
    summary = spans_by_doc.agg(*named_exprs(**count_exprs), *span_aggs)
    return (
        docs.select("doc_id")
        .dropna()
        .distinct()
        .join(summary, "doc_id", "left")
        .selectExpr(
            "doc_id",
            *(f"coalesce({name}, 0) AS {name}" for name in count_exprs),
            "sha2(coalesce(base, ''), 256) AS base_sha256",
            "coalesce(spans, '') AS spans",
        )
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained from that group."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's position in the training sequences and a checksum of its token ids."""
    pieces = settings.build_training_pieces(read_table(spark, data_dir, "documents"))
    return packing.pack_pieces(pieces.drop("ids"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a new WARC archive, read it back, and return each record's metadata."""
    archive = warc.WarcArchive(spark, new_staging_path(spark))
    archive.write(read_table(spark, data_dir, "pages"))
    records = archive.read().selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
        "record_type",
        "refers_to",
    )
    return warc.resolve_revisits(
        materialise(records), "payload_bytes", "payload_digest"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document after removing three-line windows that occur earlier in the corpus."""
    return line_dedup.remove_repeated_lines(read_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a mixture the size of the corpus, upsampling low-resource sources."""
    return mixing.sample_mixture(
        read_table(spark, data_dir, "documents"), settings.MIXTURE
    )
