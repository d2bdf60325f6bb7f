"""Queries that run the corpus operators with default settings on the tables in a data directory.

Each query reads a full table and returns one row per input row, chunk or neighbour. Large outputs,
such as token ids or spans, are summarized as a digest so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.columns import alias_columns
from tillcast.llm import recipe
from tillcast.llm.identifiers import BASE_KINDS
from tillcast.llm.language import identify_languages, train_language_identifier
from tillcast.llm.main_text import extract_main_text, train_block_labeller
from tillcast.llm.neighbours import find_nearest_neighbours
from tillcast.llm.packing import pack
from tillcast.llm.personal_data import PATTERN, RULE, find_personal_data
from tillcast.llm.quality import QUALITY_METRICS, assess_quality
from tillcast.llm.simhash import find_near_duplicates
from tillcast.llm.token_files import read_token_files, write_token_files
from tillcast.llm.urls import classify_urls, label_by_keywords, train_url_model
from tillcast.sources.tables import load
from tillcast.sources.workspace import new_folder


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules or a tree model trained on hosts labelled by abuse keywords."""
    pages = load(spark, data_dir, "pages")
    return classify_urls(
        pages,
        train_url_model(label_by_keywords(pages, recipe.ABUSE_WORDS)),
        recipe.URL_RULES,
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. ``held_out`` flags the 25% split excluded from training."""
    documents = load(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        documents, train_language_identifier(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document, along with its source's target."""
    plan = recipe.build_standard_mix(load(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and a checksum of its token ids."""
    chunks = recipe.build_training_chunks(load(spark, data_dir, "documents"))
    return pack(chunks.drop("ids"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the base PII kinds, plus all spans as ``kind:start:end``.

    Spans detected by a learned pattern have their kind prefixed with ``likely_``.
    """

    def format_spans(spans: Column) -> Column:
        def format_span(span: Column) -> Column:
            kind = F.concat(
                F.when(span.origin == PATTERN, "likely_").otherwise(""), span.kind
            )
            return F.concat_ws(":", kind, span.start, span.end)

        return F.array_join(F.transform(spans, format_span), ",")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter(
        "spans", lambda span: (span.origin == RULE) & span.kind.isin(*BASE_KINDS)
    )
    return find_personal_data(load(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        *alias_columns(
            base_sha256=F.sha2(format_spans(base_spans), 256),
            spans=format_spans(F.col("spans")),
        ),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a block labeller trained on the markup of a sample of pages."""
    pages = load(spark, data_dir, "pages")
    return extract_main_text(pages, train_block_labeller(pages))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter result, and counts of boilerplate lines and words."""
    results = assess_quality(load(spark, data_dir, "documents"))
    n_removed_lines = F.size("removed_lines").cast("long").alias("n_removed_lines")
    return results.select(
        "doc_id",
        *QUALITY_METRICS,
        "base_failed",
        "kept",
        n_removed_lines,
        "n_removed_words",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum ``doc_id`` in its near-duplicate component."""
    components = find_near_duplicates(load(spark, data_dir, "documents"))
    return components.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product among all vectors, for each ``vec_id`` divisible by 20."""
    embeddings = load(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's offset and checksum."""
    folder = new_folder(spark, "token-files")
    write_token_files(
        load(spark, data_dir, "documents"), recipe.load_archive_vocabulary(), folder
    )
    tokens = read_token_files(spark, folder)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
