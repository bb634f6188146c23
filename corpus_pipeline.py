"""From raw documents to token ids: the stages of corpus preparation.

Each stage takes ``(spark, docs, sf_dir)`` and returns what it keeps of
``docs``.  ``run`` stores every stage's result as Parquet before the next one
reads it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import byte_pairs, lines, phrases, simhash, toxicity
from tablewright.llm.labelled import fold, labelled_sample
from tablewright.llm.storage import free_name, materialise
from tablewright.sources.tables import read_table


def _row_key(spark: SparkSession, sf_dir: str) -> str:
    """The column that numbers the rows between the stages, since a doc_id may repeat or be NULL.

    The documents have no column of that name.
    """
    return free_name(read_table(spark, sf_dir, "documents"), "row_key")


def _keyed(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with a number for each row, stored so that it stays the same."""
    if key in docs.columns:
        return docs
    return materialise(docs.withColumn(key, F.monotonically_increasing_id()), "keyed-documents")


def _by_row(docs: DataFrame, key: str) -> DataFrame:
    """The texts with their row numbers as ``doc_id``."""
    return docs.select(F.col(key).alias("doc_id"), "text")


def _keep(docs: DataFrame, key: str, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose number is a ``doc_id`` of ``kept``."""
    rows = kept.select(F.col("doc_id").alias("kept_row"))
    return docs.join(rows.hint("shuffle_hash"), docs[key] == rows["kept_row"], "left_semi")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    key = _row_key(spark, sf_dir)
    docs = _keyed(docs, key)
    labels = read_table(spark, sf_dir, "labels").where(fold("doc_id", 3) != 1)
    model = toxicity.train(*labelled_sample(docs, labels, "toxic", toxicity.ROWS_PER_CLASS, toxicity.MAX_SAMPLE_BYTES))
    scores = materialise(toxicity.score_toxicity(_by_row(docs, key), model), "toxicity")
    return _keep(docs, key, scores.where(F.col("score") < toxicity.THRESHOLD))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that many documents repeat out of all but one of them."""
    return lines.drop_repeated_lines(docs, counts=False)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, that with the smallest doc_id."""
    key = _row_key(spark, sf_dir)
    docs = _keyed(docs, key)
    groups = simhash.near_duplicates(_by_row(docs, key), simhash.SHINGLE_WORDS, simhash.MAX_BITS).select(
        F.col("doc_id").alias("grouped_row"), "component_id")
    rows = docs.select("doc_id", F.col(key).alias("own_row"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "own_row"))
    kept = rows.join(groups, F.col("own_row") == F.col("grouped_row")).groupBy("component_id").agg(first.alias("first"))
    return _keep(docs, key, kept.select(F.col("first.own_row").alias("doc_id")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    key = _row_key(spark, sf_dir)
    docs = _keyed(docs, key)
    found = phrases.contamination(_by_row(docs, key), read_table(spark, sf_dir, "benchmark"))
    return _keep(docs, key, found.where("n_hit = 0"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the texts by their token ids."""
    return byte_pairs.encode(docs.drop(_row_key(spark, sf_dir)), byte_pairs.rank_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("simhash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
