"""Corpus table readers and the id handling shared by all operators.

Rows with a null id are dropped, because no result could reference them. Rows that share an id are
deduplicated, keeping the one with the maximum content value. Operators select their required
columns first, so extra input columns never collide with internal ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from market_series.llm.common.staging import materialise
from market_series.sources.folders import Folder

# A Parquet file below this size may be a single row group, which only one task can read.
ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet`, repartitioning it if it is small and has fewer files than cores."""
    folder = Folder(spark, str(data_dir).rstrip("/"))
    df = spark.read.parquet(f"{folder.path}/{name}.parquet")
    n_cores = spark.sparkContext.defaultParallelism
    if (
        folder.size(f"{name}.parquet") < ROW_GROUP_BYTES
        and len(df.inputFiles()) < n_cores
    ):
        return df.repartition(n_cores, df.columns[0])
    return df


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Drop null ids and keep one row per id. Full rows are shuffled only if duplicates exist."""
    df = df.filter(F.col(id_column).isNotNull())
    if df.groupBy(id_column).count().filter("count > 1").isEmpty():
        return df
    candidates = df.select(id_column, content_column, F.struct("*").alias("row"))
    max_row = F.max_by("row", F.struct(content_column, F.to_json("row")))
    return candidates.groupBy(id_column).agg(max_row.alias("row")).select("row.*")


def select_texts(docs: DataFrame) -> DataFrame:
    """Return one `doc_id, text` row per document, replacing null text with an empty string."""
    deduplicated = deduplicate_by_id(docs.select("doc_id", "text"))
    return deduplicated.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text"
    )


def select_utf8_texts(docs: DataFrame) -> DataFrame:
    """Return the result of `select_texts` with `text` encoded as UTF-8 bytes."""
    return select_texts(docs).selectExpr("doc_id", "binary(text) AS text")


def filter_documents_by_id(docs: DataFrame, included_ids: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is in `included_ids`, one row per id, with all columns."""
    return _join_on_doc_id(deduplicate_by_id(docs), included_ids, "left_semi")


def exclude_ids(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return the rows whose `doc_id` is not in `excluded_ids`.

    The ids are materialised first so that Spark knows their size. Within the broadcast threshold
    no text is shuffled. Above it the shuffle is on the join key `doc_id`, which cannot be skewed.
    """
    return _join_on_doc_id(
        docs, materialise(excluded_ids.select("doc_id")), "left_anti"
    )


def _join_on_doc_id(docs: DataFrame, doc_ids: DataFrame, how: str) -> DataFrame:
    ids = doc_ids.select("doc_id").alias("listed")
    return docs.alias("docs").join(ids, F.expr("docs.doc_id = listed.doc_id"), how)
