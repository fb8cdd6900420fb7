"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve the input columns, including extra ones.
Every stage accepts null ids, null texts, duplicate rows and empty tables; see its docstring for details.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from hubbub.llm.credentials import redact_secrets
from hubbub.llm.decontamination import drop_contaminated
from hubbub.llm.documents import read_corpus_table, read_documents
from hubbub.llm.near_duplicates import drop_near_duplicates
from hubbub.llm.packing import assemble_sequences, pack
from hubbub.llm.queries import TOKENIZER, toxicity_model
from hubbub.llm.tokens import tokenize, get_tokenizer_path
from hubbub.llm.toxicity import drop_toxic
from hubbub.session import build_session
from hubbub.sources.folders import materialize, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows scored 0.5 or higher by the toxicity classifier trained on the labelled documents in `sf_dir`.

    Every row, including duplicates, is scored on its full text. Null and empty texts are scored like non-toxic ones.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (similarity of at least 0.8 on five-word shingles).

    Null ids sort last, identical rows are deduplicated, and texts without words are never clustered.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Every row, including duplicates, is checked on its full text. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a redaction marker and update ``n_chars`` for the modified texts.

    No rows are dropped, and rows without secrets are unchanged. A null source counts as a separate owner.
    """
    return redact_secrets(docs, length="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of up to 2,048 tokens, with its token ids, checksum and position in a training sequence.

    Every row is packed, including duplicates. A null or empty text yields a chunk with a single end token.
    """
    return pack(tokenize(docs, get_tokenizer_path(TOKENIZER))).select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output in the shared directory."""
    docs = read_documents(spark, sf_dir)
    with scratch_scope():
        for name, stage in STAGES:
            docs = materialize(
                stage(spark, docs, sf_dir), lasting=name == STAGES[-1][0]
            )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a folder of documents into packed training sequences."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder with the tables documents, labels and benchmark",
    )
    parser.add_argument("--out", required=True, help="new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.data)).write.parquet(args.out)


if __name__ == "__main__":
    main()
