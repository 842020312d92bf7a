"""Prepare a corpus for training, stage by stage.

Every stage takes (spark, docs, tables_dir) and works on all that the one before it kept.
All but the last return documents with their columns; the last returns token counts and
digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sluice.llm.exact_dedup import drop_copies
from sluice.llm.language_crf import keep_identified
from sluice.llm.shared import stored
from sluice.llm.simhash_anchors import drop_near_copies
from sluice.llm.source_mix import repeat_documents
from sluice.llm.trie_bpe import encode_and_decode
from sluice.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents in which one language prevails."""
    return keep_identified(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return repeat_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the documents and check that they can be decoded."""
    return encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language ID", identify_language),
    ("exact dedup", remove_copies),
    ("SimHash near-dedup", remove_near_copies),
    ("source mix", mix_sources),
    ("BPE encoding and decoding", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table of documents; each result is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
