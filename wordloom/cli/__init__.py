"""Command-line interface."""

from __future__ import annotations

import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from wordloom.cli.arguments import build_parser
from wordloom.errors import DivergedError, StorageError
from wordloom.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Input errors are reported without a traceback and return exit code 1."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wordloom").setLevel(logging.INFO)
    try:
        args.command(SparkSession.getActiveSession() or build_session(), args)
    except (AnalysisException, DivergedError, StorageError, ValueError) as error:
        print(f"wordloom: {error}", file=sys.stderr)
        return 1
    return 0
