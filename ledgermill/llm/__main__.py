"""CLI entry point for the corpus jobs: ``python -m ledgermill.llm <job> --source <folder>``."""

import sys

from ledgermill.cli import main
from ledgermill.llm import queries

JOBS = (
    queries.url_verdicts,
    queries.repeated_passages,
    queries.near_duplicate_groups,
    queries.page_languages,
    queries.nearest_embeddings,
    queries.pseudonymized_texts,
    queries.license_labels,
    queries.benchmark_overlap,
    queries.document_token_counts,
    queries.document_pieces,
)

if __name__ == "__main__":
    sys.exit(main(available={job.__name__: job for job in JOBS}))
