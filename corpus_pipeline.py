"""Prepare a document corpus for training, stage by stage.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, folder)``, where ``docs``
has the columns of the table ``documents`` and ``folder`` holds the other tables, and returns
what it keeps.  Further columns of ``docs`` are passed on as they are, whatever their names.
An empty table stays empty.  :func:`run` applies them to ``documents``, each result written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import decontamination, mixing, secrets, simhash, toxicity
from tallyspark.session import work_folder
from tallyspark.sources.folder import read_folder_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, doesn't call toxic.

    Each row is judged by its text alone: null and empty texts stay, and so do or go all copies of a row.
    """
    model = toxicity.learn_from_tables(docs, read_folder_table(spark, folder, "labels"))
    return toxicity.without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Null, empty and wordless texts are copies of each other; of rows that share the smallest id one stays.
    Rows without an id can't be told apart, so all of them stay.
    """
    return simhash.first_of_groups(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item; each row is judged by its text alone, also without an id."""
    return decontamination.without_items(docs, read_folder_table(spark, folder, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, their secrets replaced by a mark and ``n_chars`` counted anew where a text changed.

    Null texts stay null; copies of a row are treated alike.
    """
    found = secrets.find_secrets(docs.select("text", F.struct("*").alias("row")))
    row, has_secrets = F.col("row"), F.size("found") > 0
    clean = found.withColumn("text", F.when(has_secrets, secrets.redacted("text", "found")).otherwise(F.col("text")))
    new = {"text": F.col("text"), "n_chars": F.when(has_secrets, F.length("text").cast("long")).otherwise(row["n_chars"])}
    return clean.select([new.get(name, row[name]).alias(name) for name in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the source mix takes, with ``copies``: how often training should see each.

    A column ``copies`` of the documents is replaced.  Null texts and others without words are taken once.
    Rows that share an id, or have none, get the copies of the one that has most.
    """
    sized = docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    copies = mixing.mix(sized).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    plan = copies.withColumnRenamed("doc_id", "planned_id")
    others = [docs[name] for name in docs.columns if name.lower() != "copies"]
    return docs.join(plan, docs["doc_id"].eqNullSafe(plan["planned_id"])).select(*others, plan["copies"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared corpus of the tables in ``folder``.  Stages are written to the cluster's shared work folder."""
    docs = read_folder_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = work_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
