"""Pipeline that converts raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory containing the labelled documents and the benchmark. Every stage except
the last preserves its input columns. Empty input produces empty output at every stage.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from guildhall.llm import byte_bpe, queries
from guildhall.llm.decontamination import drop_contaminated
from guildhall.llm.jaccard_join import drop_near_duplicates
from guildhall.llm.personal_data import mask_personal_data
from guildhall.llm.quality import drop_low_quality
from guildhall.llm.vocabulary import vocabulary_path
from guildhall.session import build_session
from guildhall.storage.scratch import materialize, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model trained on ``sf_dir``.

    Null text is treated as empty. Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs, queries.train_quality_model(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest ID in each group.

    Texts that are null or have no words never match other documents, but identical rows are still
    deduplicated.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words come from the benchmark.

    Texts that are null or have no words are kept. Duplicate rows are either all kept or all
    dropped.
    """
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data and recompute ``n_chars``, preserving all rows and null values."""
    return mask_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id`` and ``token_ids``, with digests to verify the round trip.

    Null text produces no tokens. All other columns are dropped.
    """
    tokens = byte_bpe.round_trip(docs, vocabulary_path(queries.RANK_FILE))
    return tokens.select("doc_id", *queries.token_digests(), "token_ids")


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("personal_data", mask),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir``.

    Intermediate results are materialized as Parquet in shared storage, so losing an executor only
    requires rerunning that executor's tasks.
    """
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


def main() -> None:
    parser = ArgumentParser(description="From raw documents to training tokens.")
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("tokens_dir", help="a new folder for the tokens, as Parquet")
    args, spark = parser.parse_args(), build_session()
    with scratch_scope(spark):
        run(spark, args.data_dir).write.parquet(args.tokens_dir)


if __name__ == "__main__":
    main()
