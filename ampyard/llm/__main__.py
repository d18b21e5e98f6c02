"""CLI for the corpus jobs: `python -m ampyard.llm <job> --source <folder> [--save <folder>]`."""

import sys
from collections.abc import Sequence

from ampyard import cli
from ampyard.llm import queries


def main(argv: Sequence[str] | None = None) -> int:
    parser = cli.build_job_parser(
        cli.discover_jobs(queries),
        "ampyard.llm",
        "Prepare text for language-model training.",
    )
    return cli.run(parser.parse_args(argv))


if __name__ == "__main__":
    sys.exit(main())
