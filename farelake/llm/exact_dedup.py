"""Find and drop documents with identical texts by sorting the corpus on its content.

Documents are range-partitioned on the beginning of their text and a hash of all of it: Spark
samples the splitters, which stay short however long the texts are. Each range is sorted
externally, equal texts become neighbours and are compared in full. A text that makes up a
noticeable share of the corpus would fill a range by itself; its copies are combined where they
are read instead.

A null text counts as an empty one. Rows without an identifier are kept only where no copy has
one. Further columns pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A text is frequent from this share of all rows on, and from FREQUENT_ROWS copies on. There are
# at most 1 / FREQUENT_SHARE such texts, which bounds the tables that are broadcast below.
FREQUENT_SHARE = 1e-4
FREQUENT_ROWS = 1000

BY_CONTENT = ["_head", "_hash", "_text"]


def _split(documents: DataFrame, text: str, frequent_rows: int) -> tuple[DataFrame, DataFrame]:
    """The documents with rare and with frequent texts, both with the columns to sort on.

    All columns but the text are in ``_row``, so none of them can clash with those to sort on.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    keyed = documents.select(
        F.struct(*(c for c in documents.columns if c != text)).alias("_row"),
        content.alias("_text"),
        F.col(text).isNull().alias("_null"),
        F.substring(content, 1, 16).alias("_head"),
        F.xxhash64(content).alias("_hash"),
    )
    least = max(frequent_rows, int(documents.count() * FREQUENT_SHARE) + 1)
    frequent = F.broadcast(keyed.groupBy("_hash").count().where(F.col("count") >= least).select("_hash"))
    rare = keyed.join(frequent, "_hash", "left_anti").repartitionByRange("_head", "_hash")
    return rare, keyed.join(frequent, "_hash", "left_semi")


def copy_groups(
    documents: DataFrame, id_col: str = "doc_id", text: str = "text", keep: str = "smallest",
    frequent_rows: int = FREQUENT_ROWS,
) -> DataFrame:
    """One row per document: the identifier that stays of its copies, their number, its SHA-256.

    ``keep`` says whether the smallest or the largest identifier stays.
    """
    own_id = F.col("_row")[id_col]
    kept = (F.min if keep == "smallest" else F.max)(own_id).alias("keep_id")
    digest = F.sha2(F.col("_text").cast("binary"), 256).alias("text_sha256")
    rare, frequent = _split(documents.select(id_col, text), text, frequent_rows)
    size = F.count("*").alias("group_size")
    out = [id_col, "keep_id", "group_size", "text_sha256"]
    groups = rare.groupBy(*BY_CONTENT).agg(kept, size, F.collect_list("_row").alias("_rows"))
    rows = groups.select("keep_id", "group_size", digest, F.explode("_rows").alias("_row"))
    sizes = frequent.groupBy(*BY_CONTENT).agg(kept, size).select(digest, "keep_id", "group_size")
    return rows.select(own_id.alias(id_col), *out[1:]).unionByName(
        frequent.select(own_id.alias(id_col), digest).join(F.broadcast(sizes), "text_sha256").select(*out)
    )


def drop_copies(
    documents: DataFrame, id_col: str = "doc_id", text: str = "text", frequent_rows: int = FREQUENT_ROWS
) -> DataFrame:
    """Keep of identical texts the row with the smallest identifier."""
    own_id = F.col("_row")[id_col]

    def first(rows: DataFrame) -> DataFrame:
        order = F.struct(own_id.isNull(), own_id, F.xxhash64("_row"))
        groups = rows.groupBy(*BY_CONTENT).agg(F.min_by(F.struct("_row", "_null"), order).alias("_first"))
        whole = F.when(~F.col("_first._null"), F.col("_text")).alias(text)
        return groups.select(*(whole if c == text else F.col("_first._row")[c].alias(c) for c in documents.columns))

    rare, frequent = _split(documents, text, frequent_rows)
    return first(rare).unionByName(first(frequent))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays: of equal texts, the one with the largest doc_id."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return copy_groups(documents, keep="largest").withColumn("kept", F.col("doc_id") == F.col("keep_id"))


# The same report in SQL.
DOCUMENT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       sha256(coalesce(text, '')) AS text_sha256, doc_id = max(doc_id) OVER same AS kept
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
