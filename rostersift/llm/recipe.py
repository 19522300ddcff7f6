"""Production settings for applying the generic operators to the tables in a dataset folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, lit, when

from rostersift.llm.encoders import WordEncoder
from rostersift.llm.mixing import MixtureLevel, Mixture
from rostersift.llm.quality import fit_quality_model
from rostersift.llm.token_store import TokenStore
from rostersift.workspace import allocate_scratch_folder

ID_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
COUNTING_VOCABULARY = "piece_bpe_32k.model"

TOXIC, JUNK, CLEAN = 0, 1, 2

# The corpus has no domain column, so sources are mapped to domains here. Unlisted sources default to web.
DOMAIN_SOURCES = {
    "books": ("src10", "src11", "src12", "src13", "src14"),
    "reference": ("src15", "src16", "src17", "src18", "src19"),
}
DOMAIN_WEIGHTS = {"web": 0.45, "books": 0.3, "reference": 0.25}
LANGUAGE_WEIGHTS = {"en": 0.46, "de": 0.18, "fr": 0.18, "es": 0.18}
OTHER_LANGUAGE_WEIGHT = 0.02


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / filename


def labels_to_ratings(labels: DataFrame) -> DataFrame:
    """Map the ``toxic`` and ``quality`` flags to an ordinal grade (toxic, junk or clean), or null if undetermined."""
    non_toxic_grade = when(col("quality") == 0, JUNK).when(col("quality") == 1, CLEAN)
    grade = when(col("toxic") == 1, TOXIC).when(col("toxic") == 0, non_toxic_grade)
    return labels.select("doc_id", grade.alias("grade"))


def grade_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on the labelled documents, grade all documents, and set ``keep`` where P(clean) is at least 0.5."""
    return fit_quality_model(docs, labels_to_ratings(labels)).grade(
        docs, pass_grade=CLEAN
    )


def build_target_mixture(size: float, max_epochs: int) -> Mixture:
    """Build a mixture weighted by domain and language, with equal weights for the sources in each group."""
    domain = lit("web")
    for name, sources in DOMAIN_SOURCES.items():
        domain = when(col("source").isin(*sources), name).otherwise(domain)
    levels = [
        MixtureLevel(domain, DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source"),
    ]
    return Mixture(levels, size=size, max_epochs=max_epochs)


def store_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files to ``output_dir`` or scratch space and read back document offsets, lengths and checksums."""
    encoder = WordEncoder(resolve_tokenizer_path(ID_TOKENIZER, tokenizer_dir))
    store_dir = output_dir or allocate_scratch_folder(
        docs.sparkSession, "tokens", is_output=True
    )
    store = TokenStore.write(docs, store_dir, encoder, EOS_TOKEN_ID)
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
