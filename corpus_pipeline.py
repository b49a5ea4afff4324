"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages except the last
preserve their input columns, regardless of name. Texts are never truncated, rows are never dropped for having a null
id, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from wearwatch.llm.corpus import read_documents, stored
from wearwatch.llm.jobs import PACKING_TOKENIZER, TOXICITY_THRESHOLD, fit_toxicity_model
from wearwatch.llm.packing import pack_documents
from wearwatch.llm.quality import apply_quality_rules
from wearwatch.llm.repeats import ShortRepeatLimits, remove_repeats
from wearwatch.llm.simhash import drop_near_duplicates
from wearwatch.llm.toxicity import drop_toxic
from wearwatch.llm.vocabularies import read_tokenizer_json, get_tokenizer_path
from wearwatch.sources.filesystem import ManagedFolder
from wearwatch.sources.scratch import new_scratch_path, scratch_scope


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labels in ``sf_dir`` and drop the documents it classifies as toxic.

    Null text is scored as an empty string. Duplicate rows are either all kept or all dropped.
    """
    return drop_toxic(docs, fit_toxicity_model(spark, docs, sf_dir), TOXICITY_THRESHOLD)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines per source, and drop texts that are null, short, repetitive or largely boilerplate.

    Rows with a null source are treated as one source. Duplicate rows count once and are either all kept or all dropped.
    """
    return apply_quality_rules(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of exact and near duplicates.

    Identical rows count as duplicates, as do all null and empty texts. Null ids sort last.
    """
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of over 50 words or at least 400 bytes. Rows are kept even if their text becomes empty.

    Fifty words of prose are only about 300 bytes, so the search uses a 200-byte minimum and leaves matches below both
    thresholds in place. Null text stays null, a duplicate row counts as a second occurrence, and ``n_chars`` is updated
    when the text changes.
    """
    return remove_repeats(
        docs, min_length=200, spared=ShortRepeatLimits(max_words=50, max_bytes=399)
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 1024-token sequence.

    Null or empty text produces only the end-of-text token. Duplicate rows are packed separately.
    """
    return pack_documents(
        docs, read_tokenizer_json(get_tokenizer_path(PACKING_TOKENIZER)), capacity=1024
    )


STAGES = [
    ("toxicity", without_toxic),
    ("quality_rules", without_boilerplate),
    ("simhash_near_dedup", without_near_copies),
    ("suffix_array_dedup", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet for the next stage."""
    docs = read_documents(spark, sf_dir)
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = ManagedFolder(spark, new_scratch_path(spark, name))
        with scratch_scope(spark):
            docs = stored(stage(spark, docs, sf_dir), f"{stage_dir.path}/rows")
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs
