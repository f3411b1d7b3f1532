"""``python -m factorloom.llm``: run one report on a corpus folder."""

import argparse
import inspect
from collections.abc import Sequence

from factorloom.llm import jobs
from factorloom.session import build_session

REPORTS = {
    "toxicity": jobs.toxicity_report,
    "exact-copies": jobs.exact_duplicate_report,
    "near-copies": jobs.near_duplicate_report,
    "repeated-passages": jobs.repeated_passage_report,
    "contamination": jobs.contamination_report,
    "secrets": jobs.secret_report,
    "urls": jobs.url_verdicts,
    "page-texts": jobs.page_texts,
    "loops": jobs.periodic_run_report,
    "conversation-trie": jobs.conversation_trie,
    "source-mix": jobs.source_mix,
    "bpe": jobs.bpe_round_trip,
    "token-store": jobs.token_store_round_trip,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected report."""
    parser = argparse.ArgumentParser(
        "factorloom.llm", description="Reports on a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="report")
    for name, report in REPORTS.items():
        subparser = subparsers.add_parser(name, help=inspect.getdoc(report))
        subparser.add_argument(
            "--data", required=True, help="folder of the corpus's tables"
        )
        subparser.add_argument(
            "--output", help="new folder for the result; else rows are shown"
        )
        subparser.set_defaults(report=report)

    options = parser.parse_args(argv)
    result = options.report(build_session(), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
