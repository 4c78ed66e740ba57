"""The commands and their options."""

from __future__ import annotations

from argparse import SUPPRESS, ArgumentDefaultsHelpFormatter, ArgumentParser
from collections.abc import Callable
from functools import partial

from wordloom.cli import commands
from wordloom.queries.catalog import all_queries
from wordloom.settings import (
    TOP_K,
    VECTOR_SIZE,
    WINDOW_SIZE,
    Pacing,
    TrainingSettings,
    VocabularyRule,
    Weighting,
)
from wordloom.streaming.model import MICRO_BATCH_SETTINGS

_REQUIRED_ARG_HELP = {
    "input": "glob or folder of UTF-8 text files",
    "matrix": "folder of a dictionary and its matrix",
    "dictionary": "folder of a dictionary",
    "models": "folder of saved runs",
    "run": "name of a run in that folder",
    "from-models": "folder of the run to reload",
    "from-run": "name of the run to reload",
    "delivery": "name under which this text is recorded, so that it is added only once",
    "tables": "folder of the input tables",
    "workspace": "folder for the matrix, the model and the answers",
    "inbox": "folder in which Parquet files arrive",
    "state": "folder for the job's tables and offsets",
    "output": "folder to write to",
}


def build_parser() -> ArgumentParser:
    """A parser that leaves the function to call in ``command``."""
    parser = ArgumentParser(
        "wordloom",
        description="Count co-occurrences, train word vectors and evaluate them.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, required: str, *groups: Callable[[ArgumentParser], None]
    ) -> None:
        added = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        added.set_defaults(command=command)
        for name in required.split():
            added.add_argument(
                f"--{name}",
                required=True,
                default=SUPPRESS,
                help=_REQUIRED_ARG_HELP[name],
            )
        for add_group in groups:
            add_group(added)

    reloaded = "matrix from-models from-run"
    saved = "dictionary models run"
    add(commands.count, "input output", _rule, _window)
    add(commands.train, "matrix models run", _training, _pacing)
    add(commands.resume, f"{reloaded} models run", _training, _pacing)
    add(commands.evaluate, saved, _questions, _size, _top, _result)
    add(
        commands.compare,
        "matrix models",
        _chosen_runs,
        _questions,
        _size,
        _weighting,
        _result,
    )
    stages = _rule, _window, _training, _new_run
    add(commands.text_to_answers, "input workspace", _questions, *stages, _result)
    add(commands.merge, "input matrix delivery", _window)
    add(commands.update, f"input {reloaded} output", _rule, _window, _training)
    add(commands.export, f"{saved} output", _size)
    add(commands.audit, "tables output", _other_models, _size)
    add(commands.query, "tables", _query_name, _result)
    add(commands.stream_vocabulary, "inbox state", _rule, _stream)
    add(commands.stream_matrix, "inbox state dictionary", _window, _within, _stream)
    add(commands.stream_coverage, "inbox state dictionary", _rule, _stream)
    add(commands.stream_new_words, "inbox state dictionary", _rule, _stream)
    add(commands.stream_distances, f"inbox state {saved}", _size, _stream)
    per_batch = partial(_training, usual=MICRO_BATCH_SETTINGS)
    add(
        commands.stream_training, f"inbox state {reloaded}", _window, per_batch, _stream
    )
    return parser


def _rule(parser: ArgumentParser) -> None:
    usual, add = VocabularyRule(), parser.add_argument
    add(
        "--min-count",
        type=int,
        default=usual.min_count,
        help="occurrences that a word needs",
    )
    add(
        "--min-length",
        type=int,
        default=usual.min_length,
        help="characters that a word needs",
    )
    add(
        "--word-pattern",
        default=usual.pattern,
        help="regular expression for a whole word",
    )


def _window(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--window-size", type=int, default=WINDOW_SIZE, help="tokens per window"
    )


def _within(parser: ArgumentParser) -> None:
    meaning = "what a window never leaves"
    parser.add_argument(
        "--within", choices=["line", "file"], default="line", help=meaning
    )


def _size(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--vector-size", type=int, default=VECTOR_SIZE, help="numbers per vector"
    )


def _top(parser: ArgumentParser) -> None:
    parser.add_argument("--top", type=int, default=TOP_K, help="answers per question")


def _training(
    parser: ArgumentParser, usual: TrainingSettings = TrainingSettings()
) -> None:
    _size(parser)
    add = parser.add_argument
    add("--iterations", type=int, default=usual.iterations, help="updates to make")
    add(
        "--step-size",
        type=float,
        default=usual.step_size,
        help="step of the first iteration",
    )
    add(
        "--batch-fraction",
        type=float,
        default=usual.batch_fraction,
        help="share of cells drawn",
    )
    add(
        "--seed",
        type=int,
        default=usual.seed,
        help="seed of the start and of the batches",
    )
    _weighting(parser)


def _weighting(parser: ArgumentParser) -> None:
    usual, add = Weighting(), parser.add_argument
    add("--x-max", type=float, default=usual.x_max, help="count that gets full weight")
    add("--alpha", type=float, default=usual.alpha, help="exponent of the weight")


def _questions(parser: ArgumentParser) -> None:
    add = parser.add_mutually_exclusive_group(required=True).add_argument
    add("--questions", help="Parquet dataset of analogy questions")
    add(
        "--question",
        nargs=4,
        metavar=("A", "B", "C", "D"),
        help="A is to B as C is to D",
    )


def _chosen_runs(parser: ArgumentParser) -> None:
    parser.add_argument("--runs", nargs="+", help="the runs to compare, if not all")


def _other_models(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--models", help="folder of saved runs, if not that of the tables"
    )


def _new_run(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--run", default="run1", help="name under which the model is saved"
    )


def _pacing(parser: ArgumentParser) -> None:
    usual, add = Pacing(), parser.add_argument
    add(
        "--report-every",
        type=int,
        default=usual.report_every,
        help="iterations between reports",
    )
    add(
        "--save-every",
        type=int,
        default=usual.save_every,
        help="iterations between saves",
    )
    add("--stop-after", type=int, help="pause after this iteration")
    add(
        "--min-gain",
        type=float,
        help="finish when the cost falls by no more than this share",
    )


def _query_name(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )


def _stream(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--every",
        help="keep running at this interval, such as '5 minutes', after catching up",
    )
    add("--files-per-batch", type=int, help="the most files to take in one batch")
    _result(parser)


def _result(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="new Parquet folder for the result, instead of showing it"
    )
