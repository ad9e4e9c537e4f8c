"""``python -m lotclock.llm``: run an operator on a corpus, and show or save its result."""

import sys

from pyspark.sql import DataFrame, SparkSession

from lotclock.cli import build_parser, main
from lotclock.llm.documents import read_documents
from lotclock.llm.exact_dedup import exact_duplicates
from lotclock.llm.fingerprints import fingerprint_documents
from lotclock.llm.language import document_languages
from lotclock.llm.licenses import license_mentions
from lotclock.llm.mixing import source_mix
from lotclock.llm.near_dedup import near_duplicates
from lotclock.llm.packing import packed_sequences
from lotclock.llm.quality import quality_scores
from lotclock.llm.repeats import repeated_passages
from lotclock.llm.toxicity import toxicity_scores


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 128-byte fingerprint per document for similarity estimation."""
    return fingerprint_documents(read_documents(spark, data_dir))


COMMANDS = (
    exact_duplicates,
    near_duplicates,
    repeated_passages,
    document_fingerprints,
    license_mentions,
    document_languages,
    quality_scores,
    toxicity_scores,
    source_mix,
    packed_sequences,
)

if __name__ == "__main__":
    sys.exit(
        main(
            parser=build_parser(
                COMMANDS, "Prepare a corpus for training language models."
            )
        )
    )
