"""Named queries that run the corpus operators with production settings on a directory of tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    size,
    transform,
)

from hubbub.llm import credentials, personal_formats, toxicity
from hubbub.llm.decontamination import measure_contamination
from hubbub.llm.documents import read_corpus_table, read_documents, text_or_empty
from hubbub.llm.language_id import identify_languages, train_language_model
from hubbub.llm.licences import scan_licences
from hubbub.llm.multi_index import nearest_neighbours
from hubbub.llm.near_duplicates import near_duplicate_groups
from hubbub.llm.packing import pack
from hubbub.llm.personal_data import find_personal_data
from hubbub.llm.sharding import assign_shards
from hubbub.llm.spans import sorted_by
from hubbub.llm.tokens import tokenize, get_tokenizer_path

TOKENIZER = "word_bpe_49k.json"


def _in_fold(num_folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _span_report(
    df: DataFrame, spans_col: str, kinds: Sequence[str], certain_kinds: Sequence[str]
) -> DataFrame:
    """Serialize the spans in `spans_col`, and add per-kind counts and a digest of those flagged ``certain``."""

    def serialize_spans(spans: Column) -> Column:
        sorted_spans = sorted_by(
            spans,
            lambda span: [
                span["start"],
                array_position(lit(list(kinds)), span["kind"]),
            ],
        )
        return array_join(
            transform(
                sorted_spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    certain_spans = F.filter(spans_col, lambda span: span["certain"])
    digest = sha2(serialize_spans(certain_spans), 256).alias("base_sha256")
    return df.select(
        "doc_id",
        *map(count_spans, certain_kinds),
        digest,
        serialize_spans(col(spans_col)).alias("spans"),
        spans_col,
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licences detected in each document and flag documents that consist solely of a licence text."""
    return scan_licences(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "bigint(size(licences)) AS n_licences",
        "array_join(licences.licence, ',') AS licences",
        "array_contains(licences.whole_text, true) AS is_licence_text",
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labels in `data_dir`, holding out one fifth of them."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_in_fold(5, 0))
    return toxicity.train_toxicity(read_documents(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    score = toxicity_model(spark, data_dir).score("text").alias("score")
    scored_df = read_documents(spark, data_dir).select(
        "doc_id", _in_fold(5, 0).alias("held_out"), score
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum in place of its token IDs."""
    pieces = tokenize(read_documents(spark, data_dir), get_tokenizer_path(TOKENIZER))
    return pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document, with counts of likely live credentials and widely copied examples."""
    kinds = [r.kind for r in credentials.SECRET_RULES]
    certain_kinds = [r.kind for r in credentials.SECRET_RULES if r.certain]
    report_df = _span_report(
        credentials.find_secrets(read_documents(spark, data_dir)),
        "secrets",
        kinds,
        certain_kinds,
    )
    verdict_counts = {
        f"n_{v}": expr(f"bigint(size(filter(secrets, s -> s.verdict = '{v}')))")
        for v in ("live", "example")
    }
    return report_df.withColumns(verdict_counts).drop("secrets")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, keeping identical texts in the same shard."""
    return assign_shards(
        read_documents(spark, data_dir).select("doc_id", "text"), 24
    ).select(
        "doc_id",
        "size",
        crc32(text_or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and flag the document to keep in each group."""
    groups_df = near_duplicate_groups(read_documents(spark, data_dir), shingle_words=4)
    return groups_df.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with benchmark text, using exact and proximity matches."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return measure_contamination(read_documents(spark, data_dir), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "n_near",
        "bigint(size(near_item_ids)) AS n_near_items",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours among all vectors for each vector whose ID is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"), 20)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the personal data in each document: well-formed strict matches plus the default model's predictions."""
    detections_df = find_personal_data(read_documents(spark, data_dir))
    certain_kinds = [
        generator.kind
        for generator in personal_formats.CANDIDATE_GENERATORS
        if generator.strict
    ]
    return _span_report(
        detections_df, "personal_data", personal_formats.KINDS, certain_kinds
    ).drop("personal_data")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the corpus, flagging confident results."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(3, 1)
    return identify_languages(
        docs, train_language_model(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        col("language.code").alias("lang_pred"),
        "language.score",
        "language.accepted",
    )
