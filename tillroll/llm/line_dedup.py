"""Drop lines that many documents repeat, such as licence headers and menus.

Lines are compared by a normalised key: blanks stripped at both ends and A-Z
lower-cased. A key that is long enough and stands in enough different
documents keeps its lines in one document only, the one with the largest id;
everywhere else they go. The remaining lines keep their order.

Defined cases: a null or empty text is one empty line; keys under
``min_chars`` never count; a line repeated inside one document counts that
document once; repeated rows of one id count as one document; a document
without an id counts for no line and loses every line that repeats elsewhere.
An empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import BLANKS, ascii_lower, read, written


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _identity(id_col: str, text_col: str) -> list[Column]:
    """What tells a row from others, even where an id repeats with another text."""
    return [F.col(id_col).alias("_id"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("_text_hash")]


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Positions (from 1) of the lines to drop: ``_id, _text_hash, _dropped``.

    Only hashes, ids and positions are shuffled. Documents are counted per
    (line, document) first, so a line standing in a third of all documents is
    summed in many tasks. The lines to drop are written first: their number is then
    known, and the join with them can be spread however often one line stands.
    """
    keys = (docs.select(*_identity(id_col, text_col),
                        F.posexplode(_lines(ascii_lower(F.col(text_col)))).alias("_pos", "_line"))
            .withColumn("_line", F.btrim("_line", F.lit(BLANKS)))
            .where(F.char_length("_line") >= min_chars)
            .select("_id", "_text_hash", "_pos", F.xxhash64("_line").alias("_k1"),
                    F.xxhash64(F.lit(min_chars), "_line").alias("_k2")))
    common = written(keys.groupBy("_k1", "_k2")
                     .agg(F.count_distinct("_id").alias("_docs"), F.max("_id").alias("_keeper"))
                     .where(F.col("_docs") >= min_docs).select("_k1", "_k2", "_keeper"), "common-lines")
    return (keys.join(common, ["_k1", "_k2"]).where(~F.col("_id").eqNullSafe(F.col("_keeper")))
            .groupBy("_id", "_text_hash").agg(F.collect_set(F.col("_pos") + 1).alias("_dropped")))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = 20, min_docs: int = 3, counts: bool = True) -> DataFrame:
    """The documents without their repeated lines, plus ``n_lines`` and ``n_dropped`` if ``counts``.

    A document that loses every line keeps an empty text. The two counts replace
    columns of the same names.
    """
    dropped = repeated_lines(docs, id_col, text_col, min_chars, min_docs)
    plain = docs.drop("n_lines", "n_dropped") if counts else docs
    # The row travels as one value, so that its column names can't clash with the ones used here.
    marked = plain.select(F.struct("*").alias("row"), *_identity(id_col, text_col)).alias("d").join(
        dropped.alias("r"), F.col("d._id").eqNullSafe(F.col("r._id")) & (F.col("d._text_hash") == F.col("r._text_hash")), "left")
    split = marked.select("row", _lines(F.col("row")[text_col]).alias("lines"), "_dropped")
    kept = F.array_except(F.sequence(F.lit(1), F.size("lines")), "_dropped")
    text = (F.when(F.col("_dropped").isNull(), F.col("row")[text_col])
            .otherwise(F.array_join(F.transform(kept, lambda p: F.get("lines", p - 1)), "\n")))
    sizes = [F.size("lines").cast("long").alias("n_lines"),
             F.when(F.col("_dropped").isNull(), 0).otherwise(F.size("_dropped")).cast("long").alias("n_dropped")]
    return split.select(F.col("row").withField(text_col, text).alias("row"), *(sizes if counts else [])).select(
        "row.*", *(["n_lines", "n_dropped"] if counts else []))


def run_drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many of them go, and a digest of the text that stays."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
