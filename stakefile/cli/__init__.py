"""Command-line entry point. Exits with 0 on success, 1 on job failure and 2 on bad arguments."""

import logging
from collections.abc import Sequence

from stakefile.cli.arguments import parse_arguments
from stakefile.runtime import build_session

log = logging.getLogger("stakefile")


def main(argv: Sequence[str] | None = None) -> int:
    arguments = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        arguments.command(build_session(arguments.master), arguments)
    except Exception:
        log.exception("the job failed")
        return 1
    return 0
