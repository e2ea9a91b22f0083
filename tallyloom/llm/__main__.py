"""Command-line entry point for the corpus jobs: ``python -m tallyloom.llm <command>``."""

import sys
from argparse import ArgumentParser
from collections.abc import Sequence

from tallyloom.cli import discover_jobs, run_command
from tallyloom.llm import jobs


def main(argv: Sequence[str] | None = None) -> int:
    parser = ArgumentParser(
        prog="tallyloom.llm",
        description="Prepare a text corpus for training language models.",
    )
    commands = {
        job.__name__: job
        for job in discover_jobs(jobs)
        if job is not jobs.read_corpus_table
    }
    return run_command(parser, commands, {}, argv)


if __name__ == "__main__":
    sys.exit(main())
